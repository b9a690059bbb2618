"""Validation and type inference tests. Account numbers and strings are synthetic, and some are deliberately malformed."""

from datetime import date

from ledgermill.operators.inference import (
    detect_date_columns,
    infer_column_types,
    unpivot_text,
)
from ledgermill.operators.validation import (
    check_not_null,
    check_text_length,
    check_unique_key,
    conform_to_schema,
    validate,
)
from ledgermill.schemas import BALANCES, CURRENCIES, F101, TURNOVER_MART
from tests.helpers import make_df, jan, collect_sorted_rows


def test_columns_are_matched_by_name_in_any_case_and_order(spark):
    df = make_df(
        spark,
        "ACCOUNT_RK string, note string, On_Date string",
        [("7", "a", "09.01.2018"), ("1.5", "b", " ")],
    )
    typed_df = conform_to_schema(df, BALANCES)
    assert typed_df.schema[:4] == BALANCES.schema[:4]
    assert collect_sorted_rows(
        typed_df,
        "note",
        "on_date",
        "account_rk",
        "on_date_fault",
        "account_rk_fault",
        "omitted",
    ) == [
        ("a", jan(9), 7, None, None, ["currency_rk", "balance_out"]),
        ("b", None, None, None, "unreadable", ["currency_rk", "balance_out"]),
    ]


def test_fractional_key_is_rejected_instead_of_truncated(spark):
    typed_df = conform_to_schema(
        make_df(spark, "account_rk double", [(1.5,)]), BALANCES
    )
    assert collect_sorted_rows(typed_df, "account_rk", "account_rk_fault") == [
        (None, "unreadable")
    ]


def test_omitted_measure_defaults_to_zero_and_empty_measure_stays_null(spark):
    validated_df = validate(
        make_df(spark, "ledger_account string, turn_deb_rub string", [("301", "")]),
        F101,
    )
    assert collect_sorted_rows(
        validated_df, "ledger_account", "turn_deb_rub", "turn_cre_rub"
    ) == [("301  ", None, 0)]


def test_key_columns_are_required(spark):
    validated_df = check_not_null(
        make_df(spark, TURNOVER_MART, [(None, 1)]), TURNOVER_MART
    )
    assert collect_sorted_rows(validated_df, "on_date_fault", "account_rk_fault") == [
        ("missing", None)
    ]


def test_length_check_counts_characters_and_trims_excess_trailing_spaces(spark):
    texts = ["ППП", "😀😀😀", "abcd", "abc  ", "a ", " abc"]
    df = make_df(
        spark,
        CURRENCIES,
        [(index, None, None, text) for index, text in enumerate(texts)],
    )
    validated_rows = collect_sorted_rows(
        check_text_length(df, CURRENCIES),
        "currency_rk",
        "currency_code",
        "currency_code_fault",
    )
    assert [row[1:] for row in validated_rows] == [
        ("ППП", None),
        ("😀😀😀", None),
        ("abcd", "too_long"),
        ("abc", None),
        ("a ", None),
        (" abc", "too_long"),
    ]


def test_validate_reports_first_error_in_schema_order(spark):
    schema = "balance_out string, account_rk string, on_date string"
    df = make_df(spark, schema, [("x", "", "2018-01-01"), ("1", "", "x")])
    assert collect_sorted_rows(validate(df, BALANCES), "column_name", "reason") == [
        ("account_rk", "missing"),
        ("on_date", "unreadable"),
    ]


def test_duplicate_keys_are_counted(spark):
    df = make_df(spark, "k int", [(1,), (2,), (2,), (None,), (None,), (None,)])
    assert collect_sorted_rows(check_unique_key(df, ["k"])) == [(2, 2), (None, 3)]


def test_type_inference_keeps_codes_as_strings(spark):
    columns = {
        "code": ("036", "840"),
        "number": ("30102810000000000001", "1"),
        "ledger": ("30102", " -0 "),
        "amount": ("1", "2.5e3"),
        "day": ("31.12.2017", "2018-01-09"),
        "no_day": ("31.12.2017", "30.02.2018"),
        "blank": (" ", None),
    }
    unpivoted_df = unpivot_text(
        make_df(
            spark,
            ", ".join(f"{name} string" for name in columns),
            list(zip(*columns.values())),
        )
    )
    inferred_types = dict(
        collect_sorted_rows(
            infer_column_types(unpivoted_df), "column_name", "inferred_type"
        )
    )
    assert inferred_types == dict.fromkeys(columns, "string") | {
        "ledger": "bigint",
        "amount": "double",
        "day": "date",
    }
    assert collect_sorted_rows(detect_date_columns(unpivoted_df)) == [
        ("day", "dd.MM.yyyy", 1, date(2017, 12, 31), date(2017, 12, 31)),
        ("day", "yyyy-MM-dd", 1, jan(9), jan(9)),
    ]
