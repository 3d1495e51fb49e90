"""cambio: trading-venue ledger analytics on Apache Spark.

From the raw records of a crypto trading venue (clients, accounts, transfers,
orders, trades) the library checks data quality, derives balances and status
histories, admits and matches orders, settles trades, answers revenue, price
and portfolio reports, and publishes masked views. Every function builds a
Spark DataFrame plan; nothing runs on the driver.
"""

from cambio.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
