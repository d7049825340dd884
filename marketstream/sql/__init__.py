"""DuckDB reference SQL for some jobs, one ``.sql`` file per job, used to test the Spark jobs.

Each file computes the job's result straight from the input tables (registered
as views under their table names), independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Jobs that compute the same rows as another job: streamed forms of batch jobs.
SAME_RESULT = {
    "trade_stream_job": "trade_enrich",
    "ticker_stream_job": "ticker_enrich",
    "depth_stream_job": "depth_enrich",
    "book_ticker_stream_job": "book_ticker_enrich",
    "kline_stream_job": "kline_enrich",
    "ticker_overview_stream": "ticker_overview",
    "depth_profile_stream": "depth_profile",
    "candles_stream": "candles",
    "trade_flow_stream": "trade_flow",
}


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` file in this folder and the jobs in ``SAME_RESULT``."""
    sql = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    sql.update({job: sql[same] for job, same in SAME_RESULT.items() if same in sql})
    return sql
