"""Test data quality audits on hand-written rows."""

from freightlake.quality.consistency import find_place_name_variants
from freightlake.schema import SILVER
from tests.builders import make_df, silver_row
from tests.compare import sorted_tuples


def test_detects_case_whitespace_and_unicode_variants_of_place_names(spark):
    canonical_name = "Bad T\u00f6lz"
    variants = [
        "BAD T\u00d6LZ",
        "Bad  T\u00f6lz",
        "Bad\u00a0T\u00f6lz",
        "Bad To\u0308lz",
    ]
    variants += [f"{canonical_name}\t", f" {canonical_name}\n"]
    names = [canonical_name, canonical_name, *variants, "Bad Tolz", "BadT\u00f6lz"]
    rows = [silver_row(f"e{n}", warehouse=name) for n, name in enumerate(names)]
    actual = sorted_tuples(
        find_place_name_variants(make_df(spark, rows, SILVER)),
        "spelling",
        "usual_spelling",
    )
    assert actual == sorted((variant, canonical_name) for variant in variants)
