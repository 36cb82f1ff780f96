"""Values on the edges of rules: fences, bins and text that almost parses."""

from decimal import Decimal
from lanewise.schemas import RAW_COLUMNS
from lanewise.sources.export import parse_text_export


def test_text_that_ends_in_a_new_line_does_not_parse(spark):
    text = dict.fromkeys(RAW_COLUMNS) | {"quote_date": "2024-01-02 03:04:05\n", "book_price": "12.50\n", "pnl": "12.50"}
    df = spark.createDataFrame([tuple(text.values())], ", ".join(f"`{c}` string" for c in text))
    row = parse_text_export(df).first()
    assert (row.quote_date, row.book_price, row.pnl) == (None, None, Decimal("12.50"))
