"""Registry of built-in jobs by name. Each takes a SparkSession and the input data directory."""

from chainwright.analytics import (
    activity,
    arbitrage,
    assumptions,
    greeks,
    liquidity,
    listings,
    pricing,
    screen,
    smile,
    surface,
    variance_index,
    volatility_history,
)
from chainwright.models import (
    anomalies,
    comovement,
    gap_fill,
    smile_factors,
    spread,
    ssvi,
    tiers,
)
from chainwright.plans import (
    archive,
    backfill,
    compaction,
    derived_tables,
    full_run,
    incremental,
    ingest,
    publish,
    quality_log,
    quarantine,
    refresh,
    repair,
    ticker_refresh,
    transform,
    upsert,
    watchlist,
)
from chainwright.quality import columns, feed, files, report, solvability
from chainwright.sources import quotes
from chainwright.streaming import intake, monitors, sessions, spot

JOBS = {
    job.__name__: job
    for job in (
        archive.expired_partition_archive,
        backfill.history_backfill,
        backfill.partition_slice,
        backfill.partition_inventory,
        derived_tables.closing_quotes,
        derived_tables.quote_change_history,
        full_run.chain_full_run,
        incremental.incremental_file_load,
        ingest.chain_ingest,
        publish.gated_publish,
        quality_log.quality_log_append,
        quarantine.quality_quarantine,
        refresh.partition_refresh,
        repair.spot_price_repair,
        transform.chain_transform,
        transform.chain_rerun,
        transform.landing_csv_scan,
        upsert.latest_quote_upsert,
        watchlist.watchlist_run,
        ticker_refresh.ticker_refresh_run,
        compaction.chain_table_compaction,
        quotes.standard_quotes,
        columns.raw_column_profile,
        columns.contract_symbol_audit,
        columns.stale_quote_runs,
        feed.ingest_run_outcomes,
        feed.pull_reconcile,
        feed.spot_price_audit,
        feed.feed_outages,
        feed.last_trade_age,
        files.landing_file_audit,
        files.cast_failure_report,
        report.quality_report,
        report.failure_samples,
        report.quality_rollup,
        report.quality_drift_alerts,
        solvability.iv_null_diagnosis,
        solvability.iv_null_rate_estimate,
        activity.put_fraction,
        activity.expiration_summary,
        activity.volume_oi_top,
        activity.unusual_activity_followup,
        activity.intraday_option_flow,
        activity.max_pain_strike,
        arbitrage.put_call_parity,
        arbitrage.strike_arbitrage_scan,
        arbitrage.calendar_arbitrage_scan,
        assumptions.implied_carry_rate,
        assumptions.expected_move_outcomes,
        greeks.option_greeks,
        greeks.open_interest_exposure,
        greeks.delta_skew,
        greeks.daily_pnl_attribution,
        variance_index.model_free_volatility_index,
        liquidity.liquidity_grid,
        liquidity.spread_quantiles_approx,
        liquidity.illiquid_contracts_approx,
        listings.chain_listing_changes,
        listings.contract_daily_bars,
        listings.distinct_contracts_approx,
        pricing.implied_volatility_solve,
        pricing.black_scholes_reprice,
        pricing.iv_with_daily_rate,
        pricing.iv_vs_vendor,
        pricing.last_price_iv_bias,
        pricing.american_put_iv,
        screen.sql_contract_screen,
        smile.smile_quadratic_fit,
        smile.smile_outlier_pruning,
        surface.atm_term_structure,
        surface.iv_surface_grid,
        volatility_history.iv_rank_history,
        volatility_history.realized_vs_implied,
        anomalies.quote_anomaly_scores,
        comovement.ticker_comovement_groups,
        gap_fill.iv_gap_fill_model,
        smile_factors.smile_factor_model,
        spread.spread_model,
        ssvi.arbitrage_free_surface_fit,
        tiers.liquidity_clusters,
        intake.stream_landing_transform,
        intake.stream_quote_dedup,
        monitors.stream_quality_monitor,
        monitors.stream_latest_chain,
        monitors.stream_unusual_activity,
        monitors.stream_rolling_iv,
        sessions.stream_refresh_sessions,
        spot.stream_spot_attach,
    )
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return JOBS[name].__doc__.splitlines()[0]
