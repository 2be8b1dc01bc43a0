"""Ingest raw inputs into typed tables. Records that fail to parse go to a `quarantine` table with a reason."""

from pyspark.sql import DataFrame

from lotledger.functions.columns import derive
from lotledger.jobs.outputs import Outputs, new_run
from lotledger.operators.ledger import OPERATION, normalize
from lotledger.schemas import ENTRY_COLUMNS
from lotledger.sources.candles import (
    build_asset_candles,
    get_invalid_candle_lines,
    parse_candle_lines,
)
from lotledger.sources.lines import LEDGER_FILE, PRICES_FILE, bad_lines, good_lines
from lotledger.sources.responses import (
    parse_responses,
    explode_response_ticks,
    resolve_request_prices,
    get_invalid_responses,
)
from lotledger.sources.scratch import materialize
from lotledger.sources.uploads import parse_uploads


def load_ledger(ledger: DataFrame, output_path: str) -> Outputs:
    """Save the normalized ledger as `entries`."""
    with new_run(ledger.sparkSession, output_path) as run:
        run.save(entries=normalize(ledger))
    return run


def import_ledger_files(uploads: DataFrame, output_path: str) -> Outputs:
    """Parse uploaded ledger files and save the valid lines as `entries`."""
    with new_run(uploads.sparkSession, output_path) as run:
        parsed = materialize(parse_uploads(uploads, LEDGER_FILE))
        entries = derive(good_lines(parsed), operation=OPERATION).select(
            "export_id", "line_no", *ENTRY_COLUMNS
        )
        run.save(entries=entries, quarantine=bad_lines(parsed))
    return run


def import_price_files(uploads: DataFrame, output_path: str) -> Outputs:
    """Parse uploaded price files and save the valid lines as `prices`."""
    with new_run(uploads.sparkSession, output_path) as run:
        parsed = materialize(parse_uploads(uploads, PRICES_FILE))
        run.save(prices=good_lines(parsed), quarantine=bad_lines(parsed))
    return run


def import_candles(
    candle_lines: DataFrame, candle_sources: DataFrame, output_path: str
) -> Outputs:
    """Parse candle files and save the valid lines as `candles` per asset."""
    with new_run(candle_lines.sparkSession, output_path) as run:
        parsed = materialize(parse_candle_lines(candle_lines))
        run.save(
            candles=build_asset_candles(parsed, candle_sources),
            quarantine=get_invalid_candle_lines(parsed),
        )
    return run


def import_tick_responses(responses: DataFrame, output_path: str) -> Outputs:
    """Extract market trades from price service responses and save them as `ticks`."""
    with new_run(responses.sparkSession, output_path) as run:
        parsed = materialize(parse_responses(responses))
        run.save(
            ticks=explode_response_ticks(parsed),
            quarantine=get_invalid_responses(parsed),
        )
    return run


def save_price_request_outcomes(responses: DataFrame, output_path: str) -> Outputs:
    """Save all price request outcomes as `requests`, and those that never succeeded as `failed_requests`."""
    with new_run(responses.sparkSession, output_path) as run:
        run.save(requests=resolve_request_prices(parse_responses(responses)))
        run.save(
            failed_requests=run["requests"]
            .where("price IS NULL")
            .select("pair", "since", "attempts")
        )
    return run
