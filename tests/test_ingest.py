"""Tests for parsing, storing and quarantining raw lines. Valid and malformed lines are synthetic."""

import json
import random
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from airtally.maintenance.loading import FeedArchive
from airtally.plans import preparation, storage, streams
from airtally.sources.landed import (
    AIRLINE_FEED,
    AIRPORT_FEED,
    FEEDS,
    FLIGHT_FEED,
    line_error,
)
from tests.builders import EDGE_CASE_TEXTS, MALFORMED_LINES, at_minute, make_df, rows_of
from tests.plain import parse_line

JSON_SCALARS = [
    *(
        "0 -0 7 -7 1.0 1.50 1e2 1E+2 -2.5e-3 1e999 2147483647 2147483648 -2147483649".split()
    ),
    *("9223372036854775807 9223372036854775808 1712082630 true false null".split()),
    *('"7" "1.5" "NaN" "null" "\\u0041\\/" "a\\":1,\\"b" "}]"'.split()),
    *map(json.dumps, EDGE_CASE_TEXTS),
]


def landed(spark, payloads, minute=7 * 60):
    lines = [
        (line_id, "a.jsonl", at_minute(minute), payload)
        for line_id, payload in enumerate(payloads)
    ]
    return make_df(spark, "flight_lines", lines)


def index_by_line(df, feed) -> dict[int, dict]:
    rows = df.select("line_id", *feed.columns.names).toArrow().to_pylist()
    rows_by_line_id = {row.pop("line_id"): row for row in rows}
    assert len(rows_by_line_id) == len(rows)
    return rows_by_line_id


def expected_by_line(numbered_payloads, feed) -> dict[int, dict]:
    parsed = {
        line_id: parse_line(payload, feed) for line_id, payload in numbered_payloads
    }
    return {line_id: row for line_id, row in parsed.items() if row is not None}


def random_line(rng: random.Random, keys: list[str]) -> str:
    def whitespace() -> str:
        return rng.choice(["", "", " ", "\t "])

    fields = [
        f'"{rng.choice(keys)}"{whitespace()}:{whitespace()}{rng.choice(JSON_SCALARS)}'
        for _ in range(9)
    ]
    fields.append(f'"nested": [{{"{rng.choice(keys)}": 5}}, "]"]')
    sampled_fields = rng.sample(fields, rng.randint(0, 10))
    line = f"{whitespace()}{{{whitespace()}{f',{whitespace()}'.join(sampled_fields)}{whitespace()}}}{whitespace()}"
    return rng.choice([line] * 8 + [line[: rng.randrange(len(line))], line + line])


@pytest.mark.parametrize(
    "feed", [FLIGHT_FEED, AIRPORT_FEED, AIRLINE_FEED], ids=lambda f: f.name
)
def test_parsing_random_lines_matches_strict_parser(spark, feed):
    rng = random.Random(feed.name)
    keys = [*feed.keys, "other", "ALTITUDE", "\\u0061ltitude"]
    payloads = [random_line(rng, keys) for _ in range(2000)] + MALFORMED_LINES
    lines_df = landed(spark, payloads)
    expected = expected_by_line(enumerate(payloads), feed)
    assert index_by_line(feed.parse(lines_df), feed) == expected
    rejected_ids = [
        (line_id,) for line_id in range(len(payloads)) if line_id not in expected
    ]
    assert (
        rows_of(feed.sort_out(lines_df).filter("fault IS NOT NULL"), "line_id")
        == rejected_ids
    )
    assert rows_of(lines_df.filter(line_error().isNotNull()), "line_id") == rejected_ids


def test_validation_of_mutated_lines_matches_strict_parser(spark):
    rng = random.Random(0)
    tokens = '{ "name" : 1.50 , "a" : [ 1 , { "b" : [ ] , "c" : { } } , "]" ] , "" : null }'.split()

    def make_mutated_line() -> str:
        line = list(tokens)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(line) + 1)
            line[index : index + rng.randint(0, 2)] = rng.choices(
                tokens, k=rng.randint(0, 2)
            )
        return rng.choice(["", " "]).join(line)

    payloads = [make_mutated_line() for _ in range(5000)]
    valid_ids = [
        (line_id,) for line_id in expected_by_line(enumerate(payloads), AIRPORT_FEED)
    ]
    assert 200 < len(valid_ids) < 2000
    assert rows_of(AIRPORT_FEED.parse(landed(spark, payloads)), "line_id") == valid_ids


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_deeply_nested_or_oversized_field_does_not_affect_other_fields(spark, feed):
    edge_case_fields = [
        '"x": ' + '[{"a":' * depth + "1" + "}]" * depth for depth in (1, 17, 550, 5_000)
    ]
    edge_case_fields += [f'"x": {"7" * 1_200}', f'"{"k" * 60_000}": 1']
    other_fields = '"altitude": "7", "callsign": 1.50, "latitude": "12.5", "name": 1e2, "heading": 9'
    payloads = [f"{{{field}, {other_fields}}}" for field in edge_case_fields]
    expected = dict.fromkeys(
        range(len(edge_case_fields)), parse_line(payloads[0], feed)
    )
    unbalanced_payload = payloads[2].replace("}]", "]}", 1)
    assert (
        index_by_line(feed.parse(landed(spark, [*payloads, unbalanced_payload])), feed)
        == expected
    )


def test_undeclared_fields_are_preserved_verbatim(spark):
    raw_values = [
        "12345678901234567.5",
        "1e999",
        "-0",
        "9" * 1_200,
        '{"a" : [1.0]}',
        "true",
    ]
    raw_values.append("[" * 1_100 + "]" * 1_100)
    payloads = [
        f'{{"x": 0, "\u0078": {value} , "s": "a\\n", "n": null}}'
        for value in raw_values
    ]
    parsed = sorted(
        FLIGHT_FEED.parse(landed(spark, payloads)).select("line_id", "extra").collect()
    )
    assert [row.extra for row in parsed] == [
        {"x": text, "s": "a\n", "n": None} for text in raw_values
    ]


@pytest.mark.parametrize(
    ("feed", "table", "jobs"),
    [
        (
            FLIGHT_FEED,
            "flight_lines",
            [preparation.parsed_flights, storage.ingest_flights],
        ),
        (
            AIRPORT_FEED,
            "list_lines",
            [preparation.parsed_airports, storage.ingest_airports],
        ),
        (
            AIRLINE_FEED,
            "list_lines",
            [preparation.parsed_airlines, storage.ingest_airlines],
        ),
    ],
    ids=["flights", "airports", "airlines"],
)
def test_parsing_sample_feeds_matches_strict_parser(
    spark, sample_dir, feed, table, jobs
):
    lines = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    feed_lines = [line for line in lines if line.get("feed", feed.name) == feed.name]
    expected = expected_by_line(
        ((line["line_id"], line["payload"]) for line in feed_lines), feed
    )
    for job in jobs:
        assert index_by_line(job(spark, sample_dir), feed) == expected


def test_streamed_lines_of_all_feeds_are_stored_or_quarantined_exactly_once(
    spark, small_dir
):
    actual = streams.streamed_lines(spark, small_dir).toArrow().to_pylist()
    expected = []
    for feed in FEEDS:
        for line in pq.read_table(f"{small_dir}/{feed.table}.parquet").to_pylist():
            if line.pop("feed", feed.name) != feed.name:
                continue
            pulled_at = line.pop("pulled_at")
            fields = parse_line(line["payload"], feed)
            row = (
                dict.fromkeys(actual[0])
                | line
                | {"feed": feed.name, "status": "quarantined"}
            )
            row |= dict(
                current_datetime=pulled_at,
                situationdate=f"{pulled_at:%F}",
                heure=f"{pulled_at:%H}",
            )
            if fields is not None:
                for name in (
                    ("latitude", "longitude", "altitude")
                    if feed is AIRPORT_FEED
                    else ()
                ):
                    fields[f"airport_{name}"] = fields.pop(name)
                row |= fields | {"status": "stored", "file_name": None, "payload": None}
            expected.append(row)
    sort_key = itemgetter("feed", "line_id")
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)


def test_rejects_non_standard_json(spark):
    payloads = [
        '{"latitude": NaN}',
        '{"a": 1,}',
        '{"a": +1}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
    ]
    assert FLIGHT_FEED.parse(landed(spark, payloads)).isEmpty()


def test_non_string_values_in_string_columns_are_preserved_verbatim(spark):
    line = '{"name": [1.0,  {"a" : "]"}], "latitude": 1.50, "longitude": -1E+2, "iata": true}'
    parsed_df = AIRPORT_FEED.parse(landed(spark, [line]))
    assert rows_of(parsed_df, "name", "latitude", "longitude", "iata") == [
        ('[1.0,  {"a" : "]"}]', "1.50", "-1E+2", "true")
    ]


def test_very_long_lines_are_not_truncated(spark):
    record = {
        "trail": [[1.5, 2.5]] * 50_000,
        "callsign": '\\"' * 100_000,
        "altitude": 5,
    }
    [row] = FLIGHT_FEED.parse(landed(spark, [json.dumps(record)])).collect()
    assert (row.callsign, row.altitude) == (record["callsign"], 5)
    assert json.loads(row.extra["trail"]) == record["trail"]


def test_ingest_is_idempotent_for_stored_and_quarantined_lines(spark, tmp_path):
    payloads = ['{"flight_id": 1, "squawk": "1", "squawk": "7700", "trail": [1]}', "{}"]
    archive = FeedArchive(spark, str(tmp_path), FLIGHT_FEED)
    for _ in range(2):
        archive.ingest(
            landed(spark, [*payloads, "", "[1]", '{"flight_id"']), change="first"
        )
    assert rows_of(
        archive.store.read(), "line_id", "extra", "situationdate", "heure"
    ) == [
        (0, [("trail", "[1]"), ("squawk", "7700")], "2024-03-30", "07"),
        (1, [], "2024-03-30", "07"),
    ]
    assert rows_of(
        archive.quarantine.read(), "line_id", "file_name", "payload", "fault"
    ) == [
        (2, "a.jsonl", "", "blank"),
        (3, "a.jsonl", "[1]", "not_an_object"),
        (4, "a.jsonl", '{"flight_id"', "broken_object"),
    ]
