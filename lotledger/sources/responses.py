"""Parse stored JSON responses from the price service.

A response has the form `{"result": {"<market>": [<tick>, ...], "last": ...}}`, where each tick is the array
`[price, volume, time, buy_sell, market_limit, misc, id]`. Members are parsed as variants to preserve their JSON types
and full numeric precision.
"""

from pyspark.sql import DataFrame

from lotledger.functions.columns import derive, named
from lotledger.functions.parsing import matches, pattern_for_type
from lotledger.functions.times import from_epoch
from lotledger.schemas import PRICE, QUANTITY, TICK_RESPONSES, require_columns

# Valid range of epoch seconds, covering years 1 to 9999.
_FIRST_SECOND = "-62135596800"
_LAST_SECOND = "253402300799.999999"

_ENVELOPE_SCHEMA = "answer struct<result: map<string, variant>>, complete boolean, _corrupt_record string"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TICK_JSON_PATTERN = rf'\["{pattern_for_type(PRICE)}","{pattern_for_type(QUANTITY)}",[-.E\d]+,{_JSON_STRING_PATTERN},{_JSON_STRING_PATTERN},{_JSON_STRING_PATTERN},-?\d+\]'
_EPOCH_SECONDS_SQL = "try_cast(string(tick[2]) AS decimal(38,26))"
_TICK_STRUCT_SQL = f"""struct(
    cast(string(tick[0]) AS {PRICE}) AS price,
    cast(string(tick[1]) AS {QUANTITY}) AS volume,
    if({_EPOCH_SECONDS_SQL} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, {from_epoch(f"floor({_EPOCH_SECONDS_SQL}, 6)")}, NULL) AS time,
    string(tick[3]) AS buy_sell,
    string(tick[4]) AS market_limit,
    string(tick[5]) AS misc,
    if(schema_of_variant(tick[6]) = 'BIGINT', bigint(tick[6]), NULL) AS id)"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each `body` into a `ticks` array. If any part is invalid, keep the body and set `reason` instead."""
    is_well_formed = matches("to_json(market)", rf"\[(?:{_TICK_JSON_PATTERN},?)*+\]")
    parsed_df = derive(
        require_columns(responses_df, TICK_RESPONSES, "tick responses"),
        # The parser ignores trailing content. Wrap the body in both an array and an object: no suffix is valid in both.
        alone="json_array_length(concat('[', body, ',0]')) = 2",
        envelope=f"""from_json(concat('{{"answer":', body, ',"complete":true}}'), '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})""",
        members="if(alone AND envelope.complete AND envelope._corrupt_record IS NULL, envelope.answer.result, NULL)",
        market="get(map_values(map_filter(members, (name, value) -> name != 'last')), 0)",
        listed=f"if({is_well_formed}, transform(cast(market AS array<array<variant>>), tick -> {_TICK_STRUCT_SQL}), NULL)",
        reason="""
            CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                 WHEN market IS NULL OR NOT map_contains_key(members, 'last') THEN 'no_result'
                 WHEN listed IS NULL OR exists(listed, tick -> tick.time IS NULL OR tick.id IS NULL) THEN 'bad_tick'
                 WHEN size(listed) = 0 THEN 'no_ticks'
            END""",
    )
    request_columns = (column for column in TICK_RESPONSES if column != "body")
    return parsed_df.selectExpr(
        *request_columns,
        "reason",
        "if(reason IS NULL, listed, NULL) AS ticks",
        "if(reason IS NULL, NULL, body) AS body",
    )


def explode_response_ticks(parsed_df: DataFrame) -> DataFrame:
    """Explode the valid responses into one row per tick, with its `position` in the response."""
    ticks_df = parsed_df.selectExpr(
        "response_id", "pair", "posexplode(ticks) AS (position, tick)"
    )
    return ticks_df.select("response_id", "position", "pair", "tick.*")


def get_invalid_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that produced no ticks, with the rejection reason and raw body."""
    return parsed_df.where("reason IS NOT NULL").drop("ticks")


def resolve_request_prices(parsed_df: DataFrame) -> DataFrame:
    """Price each request from the earliest tick in its first valid response. The price is null if none is valid."""
    earliest_tick = "array_min(transform(ticks, (tick, place) -> struct(tick.time AS time, place, tick.price AS price)))"
    attempts_df = derive(
        parsed_df,
        answer=f"if(reason IS NULL, struct(fetched_at, response_id, {earliest_tick} AS tick), NULL)",
    )
    requests_df = attempts_df.groupBy("pair", "since").agg(
        *named(attempts="count(*)", failures="count(reason)", first="min(answer)")
    )
    response_columns = named(
        response_id="first.response_id",
        price="first.tick.price",
        tick_time="first.tick.time",
    )
    return requests_df.select(
        "pair", "since", "attempts", "failures", *response_columns
    )
