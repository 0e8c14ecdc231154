"""Reference SQL (DuckDB dialect) for the message jobs in `stream_jobs`.

The stream's results do not depend on batch boundaries, so each streaming job's final table
can be stated as one query over the whole message table.
"""

from starling.schema import RECORD_COLUMNS

_FIELDS = [n for n, _ in RECORD_COLUMNS if n != "id"]
_INTS = {"customer_age": "INT", "product_quantity": "INT", "sale_quantity": "INT",
         "product_reviews": "INT", "sale_customer_id": "BIGINT", "sale_seller_id": "BIGINT",
         "sale_product_id": "BIGINT"}
_DECIMALS = {"product_price": "DECIMAL(12,2)", "sale_total_price": "DECIMAL(12,2)",
             "product_weight": "DECIMAL(12,2)", "product_rating": "DECIMAL(4,2)"}
_DATES = ["sale_date", "product_release_date", "product_expiry_date"]


def _f(name: str) -> str:
    # `j` is the payload when it is a JSON object and NULL otherwise, so no invalid text is
    # ever handed to the JSON functions.
    return f"json_extract_string(j, '$.\"{name}\"')"


def _mdy(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({text}, '%m/%d/%Y')::DATE END")


def _iso(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%d')::DATE END")


def _day(text: str) -> str:
    return f"coalesce({_iso(text)}, {_mdy(text)})"


def _num(name: str) -> str:
    if name in _INTS:
        return (f"CASE WHEN regexp_full_match({_f(name)}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({_f(name)} AS {_INTS[name]}) END")
    return (f"CASE WHEN regexp_full_match({_f(name)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({_f(name)} AS {_DECIMALS[name]}) END")


# Whether the payload is a JSON object; json_type only sees text that json_valid accepted.
_OBJ = ("SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type("
        "CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' END, false) AS obj "
        "FROM sale_messages")
_MISSING = " OR ".join(f"{_f(n)} IS NULL" for n in _FIELDS)
_BAD_NUMBER = " OR ".join(f"({_num(n)}) IS NULL" for n in [*_INTS, *_DECIMALS])
_BAD_DATE = " OR ".join([f"({_day(_f('sale_date'))}) IS NULL"] + [
    f"({_f(n)} <> '' AND ({_day(_f(n))}) IS NULL)" for n in _DATES[1:]])
_TYPED = ",\n       ".join(
    (f"{_num(n)} AS {n}" if n in _INTS or n in _DECIMALS
     else f"{_day(_f(n))} AS {n}" if n in _DATES else f"{_f(n)} AS {n}")
    for n in _FIELDS)

CLASSIFIED_SQL = f"""
WITH parsed AS (SELECT *, CASE WHEN obj THEN payload END AS j FROM ({_OBJ})),
objects AS (SELECT * FROM parsed WHERE obj),
judged AS (
  SELECT msg_offset, published_at, payload, j,
         CASE WHEN {_MISSING} THEN 'missing_field'
              WHEN {_BAD_NUMBER} THEN 'bad_number'
              WHEN {_BAD_DATE} THEN 'bad_date' END AS reason
  FROM objects)
SELECT msg_offset, published_at, payload, j, reason FROM judged
UNION ALL
SELECT msg_offset, published_at, payload, j,
       CASE WHEN payload IS NULL THEN 'null' ELSE 'not_json' END
FROM parsed WHERE NOT obj
"""

STREAM_QUARANTINE_SQL = f"""
SELECT msg_offset, published_at, payload, reason FROM ({CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

GOOD_MESSAGES_SQL = f"""
SELECT msg_offset, published_at,
       {_TYPED}
FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL
"""

STREAM_DECODE_SQL = GOOD_MESSAGES_SQL

STREAM_SOURCE_SQL = "SELECT msg_offset, topic_partition, published_at, payload FROM sale_messages"

STREAM_REVENUE_BY_MONTH_SQL = f"""
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       sum(sale_total_price)::DECIMAL(38,2) AS revenue, count(*) AS sales
FROM ({GOOD_MESSAGES_SQL}) GROUP BY 1, 2
"""

STREAM_TAP_SQL = f"""
SELECT count(*) AS messages, sum(sale_quantity)::BIGINT AS total_quantity,
       sum(sale_total_price)::DECIMAL(38,2) AS total_price
FROM ({GOOD_MESSAGES_SQL})
"""

# The streaming star's tables after each month of messages.
STREAM_STAR_LIVE_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', published_at) AS m FROM sale_messages),
     good AS ({GOOD_MESSAGES_SQL}),
     reached AS (SELECT m, count(g.msg_offset) AS facts, count(DISTINCT sale_customer_id) AS customers,
                        count(DISTINCT sale_product_id) AS products
                 FROM months LEFT JOIN good g ON date_trunc('month', g.published_at) <= m GROUP BY m),
     sent AS (SELECT m, count(*) AS messages
              FROM months JOIN sale_messages s ON date_trunc('month', s.published_at) <= m GROUP BY m)
SELECT year(m)::INT AS year, month(m)::INT AS month, messages, facts, messages - facts AS quarantined,
       customers, products
FROM reached JOIN sent USING (m)
"""

DATE_PARSE_COERCE_SQL = f"""
SELECT msg_offset,
       CASE WHEN obj THEN {_mdy(_f('sale_date'))} END AS sale_date,
       CASE WHEN obj THEN {_mdy(_f('product_release_date'))} END AS product_release_date,
       CASE WHEN obj THEN {_mdy(_f('product_expiry_date'))} END AS product_expiry_date
FROM (SELECT *, CASE WHEN obj THEN payload END AS j FROM ({_OBJ}))
"""

DATE_PARSE_MULTI_SQL = f"""
SELECT msg_offset, strftime(d, '%Y-%m-%d') AS sale_date_iso, d IS NOT NULL AS valid
FROM (SELECT msg_offset, {_day(_f('sale_date'))} AS d
      FROM (SELECT *, CASE WHEN obj THEN payload END AS j FROM ({_OBJ})))
"""

STREAM_STAR_SQL = f"""
WITH good AS ({GOOD_MESSAGES_SQL}),
     bad AS ({STREAM_QUARANTINE_SQL})
SELECT 'dim_date' AS table_name, count(DISTINCT sale_date) AS rows FROM good
UNION ALL SELECT 'dim_customer', count(DISTINCT sale_customer_id) FROM good
UNION ALL SELECT 'dim_seller', count(DISTINCT sale_seller_id) FROM good
UNION ALL SELECT 'dim_product', count(DISTINCT sale_product_id) FROM good
UNION ALL SELECT 'dim_store', count(DISTINCT store_name) FROM good
UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_name) FROM good
UNION ALL SELECT 'fact_sales', count(*) FROM good
UNION ALL SELECT 'quarantine', count(*) FROM bad
"""

QUARANTINE_BY_REASON_SQL = f"""
SELECT date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month, reason,
       count(*) AS messages
FROM ({STREAM_QUARANTINE_SQL}) GROUP BY 1, 2
"""


def latest_attributes_sql(key_source: str, key: str, attrs: dict[str, str]) -> str:
    """Last-arriving good message's attributes per business key (surrogate keys aside)."""
    cols = ", ".join(f"{src} AS {name}" for name, src in attrs.items())
    return (f"SELECT {key_source} AS {key}, {cols} FROM ({GOOD_MESSAGES_SQL}) "
            f"QUALIFY row_number() OVER (PARTITION BY {key_source} "
            f"ORDER BY published_at DESC, msg_offset DESC) = 1")


STREAM_PRICE_CHECK_SQL = f"""
SELECT msg_offset, product_id, sale_date, unit_price, recorded_price, recorded_on
FROM (SELECT m.msg_offset, m.sale_product_id AS product_id, m.sale_date,
             m.product_price AS unit_price, r.product_price AS recorded_price,
             r.sale_date AS recorded_on,
             row_number() OVER (PARTITION BY m.msg_offset ORDER BY r.sale_date DESC, r.loaded_at DESC,
                 TRY_CAST(regexp_extract(r.source_file, '(\\d+)\\D*$', 1) AS BIGINT) DESC, r.id DESC) AS place
      FROM ({GOOD_MESSAGES_SQL}) m JOIN sale_records r
        ON r.sale_product_id = m.sale_product_id AND r.sale_date <= m.sale_date
      WHERE r.product_price IS NOT NULL)
WHERE place = 1 AND unit_price <> recorded_price
"""

ORACLE_SQL = {
    "stream_quarantine": STREAM_QUARANTINE_SQL,
    "stream_decode": STREAM_DECODE_SQL,
    "stream_source": STREAM_SOURCE_SQL,
    "stream_revenue_by_month": STREAM_REVENUE_BY_MONTH_SQL,
    "stream_tap": STREAM_TAP_SQL,
    "date_parse_coerce": DATE_PARSE_COERCE_SQL,
    "date_parse_multi": DATE_PARSE_MULTI_SQL,
    "stream_star": STREAM_STAR_SQL,
    "stream_star_restart": STREAM_STAR_SQL,
    "stream_star_live": STREAM_STAR_LIVE_SQL,
    "stream_price_check": STREAM_PRICE_CHECK_SQL,
    "quarantine_by_reason": QUARANTINE_BY_REASON_SQL,
}
