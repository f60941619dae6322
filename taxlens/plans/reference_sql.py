"""Reference SQL of the reports, for checking the Spark plans against another engine.

Each `<name>.sql` file beside the module that computes it states a report in the plain
join-then-aggregate form, in DuckDB's dialect, over views named like the raw
tables. `@AS_OF@` stands for the run time and `@FIRST@`, `@LAST@` for a range of
run months; `render` fills them in.
"""

from __future__ import annotations

from importlib import resources

from taxlens.functions.periods import DEFAULT_AS_OF, as_of_text


PACKAGES = ("taxlens.plans",)


def _find(name: str):
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path
    raise FileNotFoundError(f"no reference SQL named {name}")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for package in PACKAGES for p in resources.files(package).iterdir() if p.name.endswith(".sql")
    )


def render(name: str, as_of=DEFAULT_AS_OF, first: int | None = None, last: int | None = None) -> str:
    text = _find(name).read_text(encoding="utf-8")
    text = text.replace("@AS_OF@", as_of_text(as_of)[:19])
    if first is not None:
        text = text.replace("@FIRST@", str(first))
    if last is not None:
        text = text.replace("@LAST@", str(last))
    return text
