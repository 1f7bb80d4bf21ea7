"""Body validation on hand-made responses (made up for the test)."""

from tidewater.sources.responses import response_cart_lines, with_parse_status
from tidewater.specs import RAW_RESPONSES

BODIES = [
    (1, "users", 200, '{"users": [{"id": 1}, {"id": 2}]}', True, 2, None),
    (2, "users", 200, '{"users": [{"id": 1}, {"id', False, None, "malformed_json"),
    (3, "users", 200, "{}", True, 0, None),
    (4, "users", 200, '{"users": []}  \n', True, 0, None),
    (5, "users", 200, '{"users": [1]} trailing', False, None, "malformed_json"),
    (6, "users", 500, '{"message": "internal error"}', False, None, "http_error"),
    (7, "users", None, None, False, None, "no_body"),
    (8, "users", 200, '{"Users": [1]}', True, 0, None),
    (9, "products", 200, '{\n  "products": [\n    {"id": 3}\n  ]\n}', True, 1, None),
]


def test_parse_status(spark):
    rows = [(i, t, "u", None, s, b, None) for i, t, s, b, *_ in BODIES]
    df = with_parse_status(spark.createDataFrame(rows, RAW_RESPONSES))
    got = {r["response_id"]: (r["ok"], r["record_count"], r["reason"]) for r in df.collect()}
    assert got == {i: (ok, n, why) for i, _, _, _, ok, n, why in BODIES}


def test_whole_number_quantities(spark):
    body = '{"carts": [{"id": 5, "userId": 7, "total": 3.0, "products": [{"id": 1, "price": 1.5, "quantity": 2.0}]}]}'
    df = response_cart_lines(spark.createDataFrame([(1, "carts", "u", None, 200, body, None)], RAW_RESPONSES))
    row = df.collect()[0]
    assert row["quantity"] == 2 and row["cart_id"] == 5 and row["total_cart_value"] == 3.0
