"""The secret scan against a character-by-character search, and on very long texts. All credentials are made up."""

import os
import random
import string
import time

import pytest

from taxlens.llm import secrets

VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def run_of(text, at, chars):
    end = at
    while end < len(text) and text[end] in chars:
        end += 1
    return end


def assignment(text, at):
    """The end of the assignment that begins at `at` and where its value begins, or None."""
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at : at + len(name)].lower() != name:
            continue
        # An optional quote may also be left to the next part, but no part after it could take it.
        k = at + len(name)
        k += text[k : k + 1] in ("'", '"') and k < len(text)
        k = run_of(text, k, " ")
        if text[k : k + 1] not in (":", "="):
            continue
        k = run_of(text, k + 1, " ")
        value = k + (text[k : k + 1] in ("'", '"') and k < len(text))
        end = run_of(text, value, VALUE)
        if end > value:
            return end, value
    return None


def plain_search(text):
    found, at = [], 0
    while at < len(text):
        hit = assignment(text, at)
        if hit and hit[0] - hit[1] >= 6:
            found.append((at, "assign", hit[0]))
        at = hit[0] if hit else at + 1
    for kind, start, chars, least in (("access", "AKIA", set(string.ascii_uppercase + string.digits), 20), ("hex", "", set("0123456789abcdef"), 24)):
        at = 0
        while at < len(text):
            end = run_of(text, at + len(start), chars) if text.startswith(start, at) else at
            if end > at + len(start):
                if end - at >= least:
                    found.append((at, kind, end))
                at = end
            else:
                at += 1
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_known_forms_equal_a_plain_search(ranks):
    rng = random.Random(3)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "'", '"', " ", "  ", ":", "=", "==", "AKIA", "AKIA" + "Z9" * 8, "0f" * 12, "é", "\n", "ab", "x.y-", "12345", "ABCDEF"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert [s for s in secrets.find_secrets(text, ranks) if s[1] != "random"] == plain_search(text), text


def test_random_keys_of_letters_and_behind_an_access_id(ranks):
    rng = random.Random(5)
    letters = ["".join(rng.choices(string.ascii_letters, k=32)) for _ in range(300)]
    found = [secrets.find_secrets(f"see {key} here", ranks) == [(4, "random", 36)] for key in letters]
    assert sum(found) > 0.95 * len(found)
    access, key = "AKIA" + "Q7" * 8, "wJalrXUtnFEMIK7MDENGbPxRfiCYzEXAMPLEKEYx"
    assert secrets.find_secrets(f"{access}/{key}", ranks) == [(0, "access", 20), (21, "random", 61)]
    for name in ("getMonthlyStatementForTaxpayer", "Unternehmenssteuererklaerung", "report_2024_final_version_v2"):
        assert secrets.find_secrets(name, ranks) == []


def test_time_grows_with_the_text(ranks):
    begin = time.monotonic()
    text = ("0123456789abcdef" * 2 + " ") * 200_000
    assert len(secrets.find_secrets(text, ranks)) == 200_000
    assert time.monotonic() - begin < 30
