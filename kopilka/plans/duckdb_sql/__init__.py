"""DuckDB SQL stating the results of the jobs that plain SQL can express.

Each file is written independently of the Spark code (``json_each``,
``ASOF JOIN``, correlated sums) so that the two cannot share a mistake.  The
queries read the landed tables as views named after them; the typed ledger,
prices and cash effects are prepended as common table expressions.
"""

from __future__ import annotations

from importlib import resources

AS_OF = "2024-12-31"

# Query name -> (SQL file, shared tables it needs, in dependency order).
QUERIES = {
    "ledger_load": ("typed_ledger", ()),
    "price_load": ("typed_prices", ()),
    "cash_balances": ("cash_balances", ("ledger", "cash_effects")),
    "cash_balance_history": ("cash_balance_history", ("ledger", "cash_effects")),
    "dividend_income": ("dividend_income", ("ledger",)),
    "fee_summary": ("fee_summary", ("ledger",)),
    "fifo_lots": ("fifo_lots", ("ledger",)),
    "price_universe": ("price_universe", ("ledger",)),
    "reporting_series": ("reporting_series", ("ledger",)),
    "bond_universe": ("bond_universe", ("ledger",)),
    "fx_rates": ("fx_rates", ("prices",)),
    "fx_daily_factors": ("fx_daily_factors", ("prices",)),
    "daily_last_close": ("daily_last_close", ("prices",)),
    "price_gaps": ("price_gaps", ("prices",)),
    "ledger_parse_issues": ("ledger_parse_issues", ("records",)),
    "ledger_key_check": ("ledger_key_check", ("records",)),
    "cash_total_converted": ("cash_total_converted", ("ledger", "cash_effects", "prices")),
    "unpriced_instruments": ("unpriced_instruments", ("ledger", "prices")),
    "backfill_windows": ("backfill_windows", ("ledger",)),
    "stale_prices": ("stale_prices", ("ledger", "prices")),
    "negative_positions": ("negative_positions", ("ledger",)),
    "ledger_corrections": ("ledger_corrections", ("export_records",)),
    "ledger_as_known_at": ("ledger_as_known_at", ("export_records",)),
    "order_list_extract": ("order_list_extract", ()),
    "receipt_links": ("receipt_links", ()),
}
_SHARED = {"ledger": "typed_ledger", "prices": "typed_prices", "cash_effects": "cash_effects",
           "records": "ledger_records", "export_records": "export_records"}


def _text(name: str) -> str:
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().replace("{as_of}", AS_OF)


def sql(query: str) -> str:
    """Complete DuckDB SQL for one query, with its shared tables as CTEs."""
    main, shared = QUERIES[query]
    if not shared:
        return _text(main)
    ctes = ",\n".join(f"{t} AS (\n{_text(_SHARED[t])}\n)" for t in shared)
    body = _text(main)
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {ctes},\n{body[15:]}"
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    return {q: sql(q) for q in QUERIES}
