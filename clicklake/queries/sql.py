"""SQL building blocks shared by the DuckDB versions of the queries."""


def _clean(col: str) -> str:
    return f"nullif(trim({col}), '')"


def _time(text: str) -> str:
    # Drop one trailing ' UTC', then accept exactly 'yyyy-MM-dd HH:mm:ss' naming a real second.
    bare = f"(CASE WHEN suffix({text}, ' UTC') THEN left({text}, length({text}) - 4) ELSE {text} END)"
    shape = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    return (f"(CASE WHEN regexp_full_match({bare}, {shape}) "
            f"THEN timezone('UTC', try_strptime({bare}, '%Y-%m-%d %H:%M:%S')) END)")


def _long(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def _double(text: str) -> str:
    shape = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
    value = f"try_cast({text} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({text}, {shape}) AND NOT isinf({value}) "
            f"AND NOT isnan({value}) THEN {value} END)")


def time_only(col: str) -> str:
    """Parsed event time from raw text: trimmed, one ' UTC' dropped, strict shape."""
    return _time(f"trim({col})")


def long_only(col: str) -> str:
    return _long(f"trim({col})")


def double_only(col: str) -> str:
    return _double(f"trim({col})")


# Raw shop events typed by the silver rules: trimmed, blank as NULL, parsed and cast.
TYPED_SHOP_EVENTS = f"""
SELECT
  {_time(_clean('event_time'))} AS event_time,
  {_clean('event_type')} AS event_type,
  {_long(_clean('product_id'))} AS product_id,
  {_long(_clean('category_id'))} AS category_id,
  {_clean('category_code')} AS category_code,
  {_clean('brand')} AS brand,
  {_double(_clean('price'))} AS price,
  {_long(_clean('user_id'))} AS user_id,
  {_clean('user_session')} AS user_session
FROM shop_events
"""

# Typed rows that carry every required field.
REQUIRED_SHOP_EVENTS = f"""
SELECT * FROM ({TYPED_SHOP_EVENTS}) AS typed
WHERE event_time IS NOT NULL AND event_type IS NOT NULL
  AND user_id IS NOT NULL AND user_session IS NOT NULL
"""

EVENT_COLUMNS = ("event_time, event_type, product_id, category_id, category_code, brand, "
                 "price, user_id, user_session")

# The missing-price policy over the required rows: keep, drop below a 5% share, else fill.
PRICE_POLICY = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE price IS NULL) AS k,
       quantile_disc(price, 0.5) AS m
FROM ({REQUIRED_SHOP_EVENTS}) AS r
"""

PRICED_SHOP_EVENTS = f"""
SELECT r.event_time, r.event_type, r.product_id, r.category_id, r.category_code, r.brand,
       CASE WHEN r.price IS NULL AND p.k * 1.0 / p.n >= 0.05 THEN p.m ELSE r.price END AS price,
       r.user_id, r.user_session
FROM ({REQUIRED_SHOP_EVENTS}) AS r, ({PRICE_POLICY}) AS p
WHERE r.price IS NOT NULL OR p.k * 1.0 / p.n >= 0.05
"""


def sessions_of(rows: str, key: str = "user_id", time: str = "event_time") -> str:
    """Rows of ``rows`` with session_id: a new session after a gap over 1,800 s; ties share."""
    return f"""
SELECT * EXCLUDE (start_flag), {key}::VARCHAR || '_' ||
       sum(start_flag) OVER (PARTITION BY {key} ORDER BY {time}
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::VARCHAR AS session_id
FROM (
  SELECT *, CASE WHEN lag({time}) OVER (PARTITION BY {key} ORDER BY {time}) IS NULL
                   OR epoch({time}) - epoch(lag({time}) OVER (PARTITION BY {key} ORDER BY {time})) > 1800
                 THEN 1 ELSE 0 END AS start_flag
  FROM ({rows}) AS s
) AS flagged
"""


# Silver rows without the run time: typed, required, priced, filled, distinct, sessionized.
SILVER_SHOP_EVENTS = sessions_of(f"""
SELECT DISTINCT event_time, event_type, product_id, category_id,
       coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand,
       price, user_id, user_session
FROM ({PRICED_SHOP_EVENTS}) AS p
""")


def is_nan(col: str) -> str:
    """NaN test that does not trust column statistics (Parquet min/max omit NaN)."""
    return f"(lower(CAST({col} AS VARCHAR)) = 'nan')"


def half_up(num: str, den: str, factor: int = 100, digits: int = 2) -> str:
    """round(factor * num / den, digits), halves away from zero, on whole numbers (num >= 0)."""
    m = factor * 10**digits
    return (f"(CASE WHEN ({den}) <> 0 THEN ((2 * {m} * ({num})::HUGEINT + ({den})) "
            f"// (2 * ({den})::HUGEINT))::DOUBLE / {10**digits} END)")


def money(price: str, keep: str = "TRUE") -> str:
    """Exact sum of ``price`` where ``keep``, rounded to cents; NaN if a NaN is summed."""
    return (f"(CASE WHEN bool_or(({keep}) AND {is_nan(price)}) THEN 'NaN'::DOUBLE "
            f"ELSE round(sum(CASE WHEN ({keep}) AND NOT {is_nan(price)} "
            f"THEN {price}::DECIMAL(30,8) END), 2)::DOUBLE END)")
