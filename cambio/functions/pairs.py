"""Base and quote currency of an order.

For a BUY the traded (base) currency is the order currency and the paying
(quote) currency is that of the order's own account; for a SELL they swap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_currency(side: str = "order_type_code", order_currency: str = "order_currency_id",
                  account_currency: str = "account_currency_id") -> Column:
    return F.when(F.col(side) == "BUY", F.col(order_currency)).otherwise(F.col(account_currency))


def quote_currency(side: str = "order_type_code", order_currency: str = "order_currency_id",
                   account_currency: str = "account_currency_id") -> Column:
    return F.when(F.col(side) == "BUY", F.col(account_currency)).otherwise(F.col(order_currency))
