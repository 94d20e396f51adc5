"""Column functions on hand-made odd values."""
from wellhouse.functions import keys


def test_api_numbers(spark):
    # identifiers made up for the test, dashed, padded and missing
    rows = spark.createDataFrame([(u,) for u in ["50-133-20539-00-00", " 50-133-20539-00", "501332053900", None, "50-13X-20539-00"]],
                                 "u string")
    got = [tuple(r) for r in rows.select(
        keys.normalize_api("u"), keys.api14(keys.normalize_api("u")), keys.request_id(keys.normalize_api("u")),
        keys.all_digits(keys.api14(keys.normalize_api("u")))).collect()]
    assert got == [("501332053900", "50133205390000", "50133205390000", True),
                   (" 50133205390", " 5013320539000", " 5013320539000", False),
                   ("501332053900", "50133205390000", "50133205390000", True),
                   (None, None, "NA00", False),
                   ("5013X2053900", "5013X205390000", "5013X205390000", False)]


def test_parent_key_and_contains(spark):
    rows = spark.createDataFrame([("502830001000.01", "Dakota Flats - DKF"), ("5028", None)], "k string, a string")
    got = [tuple(r) for r in rows.select(keys.parent_key("k"), keys.contains_ignore_case("a", "ak")).collect()]
    assert got == [("502830001000", True), ("5028", False)]
