"""The library's query functions by name, for tests."""

from hindcast.plans import jobs, products, queries

QUERY_FUNCTIONS = {
    **{n: getattr(queries, n) for n in dir(queries) if not n.startswith("_")},
    "evaluation_report": jobs.evaluation_report,
    "forecast_ingest": jobs.forecast_ingest,
    "observation_ingest": jobs.observation_ingest,
    "evaluation_run": jobs.evaluation_run,
    "mae_snapshot": jobs.mae_snapshot,
    "mae_leaderboard": jobs.mae_leaderboard,
    "write_snapshot": jobs.write_snapshot,
    "leaderboard_history": jobs.leaderboard_history,
    "daily_cycle": jobs.daily_cycle,
    "dashboard_refresh": jobs.dashboard_refresh,
    "horizon_backfill": products.horizon_backfill,
    "blended_forecast": products.blended_forecast,
    "forecast_intervals": products.forecast_intervals,
    "payload_reconciliation": products.payload_reconciliation,
    "suspect_observations": products.suspect_observations,
}
