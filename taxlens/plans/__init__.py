"""The jobs, one module per subject.

`autodebit` (ledger ingest, streaks, per-period reports, sketches),
`locations` (devices, activity, locations table and its refresh), `offline`
(offline report and its history), `collection` (reconciliation and history),
`progress` (turnover progress and backfill), `summary` (summary reports and
ingest), `quality` (orphans and quarantine), `payments` (keyed merge),
`groups` (outlets linked by owner or device), `arrears` (tax shortfalls and
debit recovery), `forecast`, `risk` and `nightly` (the snapshot run). Each
report's reference SQL sits beside them as `<name>.sql`.
"""
