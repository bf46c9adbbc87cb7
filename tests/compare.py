"""Order-insensitive comparison of query results as bags of normalised rows."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int):
        return Decimal(v).normalize()
    return v


def bag(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_bag(spark_rows, sql_rows, digits: int = 10, show: int = 5) -> None:
    a, b = bag(spark_rows, digits), bag(sql_rows, digits)
    if a != b:
        only_spark = list((a - b).elements())[:show]
        only_sql = list((b - a).elements())[:show]
        raise AssertionError(f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
                             f"spark: {only_spark}\nsql:   {only_sql}")
