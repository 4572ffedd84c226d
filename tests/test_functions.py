"""Test column functions on hand-picked and generated values. The malformed inputs are synthetic."""

import csv
import io
import json
import random
import time
from datetime import datetime
from html.entities import html5
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, raise_error, sequence

from ranktide.functions import (
    captions,
    digests,
    envelopes,
    fields,
    markup,
    paths,
    scores,
    times,
)
from tests import brute_force
from tests.support import create_df

fast_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)
single_line_text = st.text(st.sampled_from('",\\ a가🎉\t#'), max_size=6)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, f"at int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("at", function(col("value"))).collect())]


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@fast_settings
@given(
    st.lists(
        st.lists(single_line_text, min_size=2, max_size=4), min_size=10, max_size=30
    )
)
def test_split_fields_parses_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert (
        apply_column_function(
            spark, fields.split_fields, buffer.getvalue().split("\n")[:-1]
        )
        == rows
    )


@fast_settings
@given(st.lists(single_line_text, min_size=10, max_size=30))
def test_split_fields_inverts_quote_field(spark, titles):
    assert apply_column_function(
        spark, lambda title: fields.split_fields(fields.quote_field(title)), titles
    ) == [[t] for t in titles]


def test_unquoted_mode_splits_on_commas_inside_quotes(spark):
    assert_column_results(
        spark,
        lambda line: fields.split_fields(line, quoted=False),
        {'1,"a,b"': ["1", '"a', 'b"']},
    )


def test_data_lines(spark):
    cases = {
        None: [],
        "": [],
        "h": [],
        "h\r\n\r\n\n": [],
        "\na": ["a"],
        "h\r\na\r\n\r\n \n": ["a", " "],
    }
    assert_column_results(spark, fields.data_lines, cases)
    assert_column_results(
        spark,
        fields.has_data_lines,
        {text: bool(lines) for text, lines in cases.items()},
    )


def test_typed_fields_are_null_unless_well_formed(spark):
    assert_column_results(
        spark,
        fields.to_integer,
        {
            "007": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            "７": None,
        },
    )
    assert_column_results(
        spark,
        fields.to_double,
        {"2.5": 2.5, "1e2": 100.0, "NaN": None, "1d": None, "": None},
    )
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "0000-01-01 00:00:00",
            "2024",
            "now",
        ]
    )
    assert_column_results(
        spark,
        fields.to_timestamp,
        {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59), **invalid_cases},
    )


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    def format_timestamp(ts):
        floored = times.floor_time(ts, times.RUN_INTERVAL).cast("string")
        return array(
            times.run_id(ts), times.hour_key(ts), times.display_time(ts), floored
        )

    expected = [
        "2024-03-10_02-37-05",
        "2024-03-10_02-00-00",
        "24/03/10 02:37:05",
        "2024-03-10 02:30:00",
    ]
    assert_column_results(
        spark,
        format_timestamp,
        {datetime(2024, 3, 10, 2, 37, 5, 900): expected},
        "timestamp_ntz",
    )


def test_hour_keys_cross_year_boundary(spark):
    keys = ["2024-01-01_00-00-00", "2023-12-31_23-00-00"]
    assert_column_results(
        spark,
        times.hour_keys_seen,
        {datetime(2024, 1, 1, 0, 10): keys},
        "timestamp_ntz",
    )
    assert_column_results(
        spark, times.parse_run_id, {keys[1]: datetime(2023, 12, 31, 23), "junk": None}
    )


def test_run_of_input_path(spark):
    invalid_paths = [
        "2024-03-01_00-10-00.csv",
        "a/2024-03-01_00-10-00.csv\n",
        "a/2024-03-01 00:10:00.csv",
        "a/latest.csv",
    ]
    valid_cases = {"a/2024-03-01_00-10-00.csv": datetime(2024, 3, 1, 0, 10)}
    assert_column_results(
        spark, paths.run_of_input_path, valid_cases | dict.fromkeys(invalid_paths)
    )


def test_caption_time(spark):
    def parse_with_and_without_midnight_fix(caption):
        parts = captions.parse_caption_fields(caption)
        return array(
            captions.caption_to_timestamp(parts),
            captions.caption_to_timestamp(parts, fix_midnight=False),
        )

    def make_timestamps(*hours):
        return [datetime(2023, 9, 2, hour, 5) for hour in hours]

    day = "2023년 9월 2일 토요일"
    invalid_captions = [
        f"{day} 오후 13:05",
        f"{day} 오후 3:61",
        f"{day} 오후 2147483647:05",
        f"{day} 오후 3:05 기준",
        None,
    ]
    invalid_captions += [
        "2023년 2월 30일 토요일 오후 3:05",
        "0년 9월 2일 토요일 오후 3:05",
        "10000년 9월 2일 토요일 오후 3:05",
    ]
    valid_hours = {
        "오후 3": (15, 15),
        "오전 3": (3, 3),
        "오후 12": (12, 12),
        "오전 12": (0, 12),
        "PM 3": (15, 15),
    }
    assert_column_results(
        spark,
        parse_with_and_without_midnight_fix,
        {
            f"{day} {hour_text}:05": make_timestamps(*hours)
            for hour_text, hours in valid_hours.items()
        },
    )
    assert_column_results(
        spark,
        parse_with_and_without_midnight_fix,
        dict.fromkeys(invalid_captions, [None, None]),
    )


def test_extract_texts_by_class(spark):
    cases = {
        None: [],
        "<P CLASS=x>a</p><b class = 'y\tx'>b</b><i class='x-y X'>c</i><i data-class='x'>d</i>": [
            "a",
            "b",
        ],
        '<i title="<b class=x>no</b>" class="[&>p] x">a < b</i>': ["a < b"],
        "<b title=' class=x '>no</b><b class=y class=x>no</b>": [],
        "<!-- <b class=x>no</b> --><script>'<b class=x>no</b>'</script><STYLE><b class=x>no</b></style >": [],
        "<script><!-- </script><b class=x>a<!-- <script> -->b</b><!-- <b class=x>cut off</b>": [
            "ab"
        ],
        "<b class=x>a<b>b<i>c</i></b><br>d</b>e": ["abcd"],
        "</b></b> x <b class=x>a<b class=x>b</b>c<b class=x": ["a", "b"],
        "<b class=x>a<b class=x>b</b></b><b class=x></b>": ["ab", "b", ""],
        "<b class=x>\n a&nbsp;&#32;\tb\u3000</b>": ["a b\u3000"],
        "<b class=x>&amp;lt; &#x1F389;&#44032; &eacute;&apos; R&D &nope; &#0;&#99999999999;</b>": [
            "&lt; 🎉가 é' R&D &nope; \ufffd\ufffd"
        ],
        "<b class=x>&#150;&#x80;&#129;</b>": ["–€\x81"],
        "<b class=x>" + "a<i>b</i>" * 30_000 + "</b>": ["ab" * 30_000],
        "<p class=x>a" * 3000: ["a"] * 3000,
    }
    assert_column_results(
        spark,
        lambda html: markup.extract_texts_by_class(markup.outline(html), "x"),
        cases,
    )


def titles_of(html):
    return markup.extract_texts_by_class(markup.outline(html), "rank-text")


def test_deep_nesting_and_all_named_entities_match_html_parser(spark):
    contents = [
        "<span>" * depth + "deep" + "</SPAN>" * depth + " tail"
        for depth in (32, 33, 1_000, 5_000)
    ]
    contents += [
        "A&AMP;B &lpar;x&rpar; a&comma;b R&amp D &notit; &ampx &am; &;",
        *(f"a&{name}b" for name in html5),
    ]
    pages = [
        f"<span><span class=rank-text>{content}</span>out</span>"
        for content in contents
    ]
    assert apply_column_function(spark, titles_of, pages) == [
        brute_force.extract_page_texts(page)[2] for page in pages
    ]


def test_parses_malformed_and_large_html_in_linear_time(spark):
    pages = [
        "<b class=rank-text>a</b>" + filler * 50_000
        for filler in ("x <a y ", "<!x ", "<a b='", "<b>")
    ]
    start_time = time.monotonic()
    assert apply_column_function(spark, titles_of, pages) == [["a"]] * 4
    assert apply_column_function(
        spark, titles_of, ["<b class=rank-text>a</b>" * 50_000]
    ) == [["a"] * 50_000]
    assert time.monotonic() - start_time < 20


def test_skips_tag_pairing_when_next_same_name_tag_closes_element(spark):
    cases = {
        "<ol><li><A class=rank-text>a<b>b</b><br></a>c<i class=rank-text></I>": [
            "ab",
            "",
        ],
        "<p>none": [],
    }
    error_expr = raise_error("all tags were paired").cast(
        "array<struct<start: int, end: int>>"
    )
    with mock.patch.object(markup, "_elements", return_value=error_expr):
        assert_column_results(spark, titles_of, cases)


def test_end_tag_fast_path_matches_full_tag_pairing(spark):
    rng = random.Random(6)
    fragments = [
        "<b class=rank-text>",
        "<BR class='y rank-text'>",
        "<b>",
        "<br>",
        "</b>",
        "</B>",
        "</br>",
        "<!x>",
    ]
    fragments += [
        "</b class=rank-text>",
        "<rank-text>",
        "a",
        "b ",
        "&am",
        "p;",
        "<",
        "\ufdd0",
        "\ufdd1",
        "<i>c" * 16,
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    with mock.patch.object(markup, "_UP_TO_NEAR_END", "()(?!)"):
        expected = apply_column_function(spark, titles_of, pages)
    assert apply_column_function(spark, titles_of, pages) == expected


def test_rounded_ratio_equals_half_up_rounding(spark):
    ratios_df = spark.range(-700, 700).select(
        "id", explode(sequence(lit(1), lit(60))).alias("count")
    )
    rounded = scores.rounded_ratio(col("id"), col("count"))
    assert ratios_df.where(
        ~rounded.eqNullSafe(F.round(col("id") / col("count"), 1))
    ).isEmpty()


def test_render_digest(spark):
    run_ts = times.timestamp_ntz_lit(datetime(2023, 9, 2, 6, 10))
    title_lists = [[], ["B", None], list("x" * 100)]
    empty, short, long = apply_column_function(
        spark, lambda t: digests.render_digest(run_ts, t), title_lists, "array<string>"
    )
    assert empty == "[최근 1시간 인기 검색어] \n기준시간: 23/09/02 06:10:00 \n"
    assert short == empty + " 1.  B\n 2.  "
    assert long.endswith("\n99.  x\n100.  x")
    legacy = apply_column_function(
        spark,
        lambda t: digests.render_digest(run_ts, t, digests.TWO_HOUR_DIGEST),
        title_lists,
        "array<string>",
    )
    assert (
        legacy[1]
        == "[최근 2시간 내 인기 검색어 순위] \n23/09/02 06:10:00 \n1.  B\n2.  "
    )


@fast_settings
@given(st.lists(st.lists(single_line_text, max_size=12), min_size=5, max_size=10))
def test_parse_digest_titles_inverts_render_digest(spark, title_lists):
    def round_trip(titles):
        return digests.parse_digest_titles(
            digests.render_digest(times.timestamp_ntz_lit(datetime(2024, 1, 1)), titles)
        )

    assert (
        apply_column_function(spark, round_trip, title_lists, "array<string>")
        == title_lists
    )


@fast_settings
@given(st.lists(st.text(max_size=8), min_size=10, max_size=20))
def test_envelopes_round_trip_through_json(spark, texts):
    values = apply_column_function(
        spark, lambda text: envelopes.encode_envelope(text, lit(None)), texts
    )
    assert [json.loads(value) for value in values] == [
        {"text": text, "output_path": None} for text in texts
    ]
    assert apply_column_function(
        spark, envelopes.decode_envelope, values, "binary"
    ) == [(None, text, None) for text in texts]


def test_decode_envelope_reports_first_validation_error(spark):
    valid = b'{"text": "a", "output_path": null}'
    values_by_reason = {
        None: [valid, b' {"x": {"text": 1}, "output_path": "p", "text": "\\uac00"}\n'],
        "no_value": [None],
        "bad_utf8": [b'{"text": "\xc3\xd6"}', b"\xed\xa0\x80"],
        "bad_json": [
            b"",
            b"null",
            b'"a"',
            b"1",
            b"[]",
            b"[" + valid + b"]",
            valid[:-1],
            valid.replace(b'"', b"'"),
        ]
        + [valid + suffix for suffix in (b" x", b"}", b"]", valid, b',"a":1', b",{}")]
        + [b'{"text": "a", "output_path": null, "x": NaN}'],
        "bad_fields": [
            b"{}",
            b'{"text": "a"}',
            b'{"text": 1, "output_path": null}',
            b'{"text": "a", "output_path": 0}',
        ]
        + [
            b'{"text": null, "output_path": "p"}',
            b'{"text": ["a"], "output_path": "p"}',
        ],
    }
    cases = {
        value: reason for reason, values in values_by_reason.items() for value in values
    }
    assert_column_results(
        spark, lambda value: envelopes.decode_envelope(value)["reason"], cases, "binary"
    )
