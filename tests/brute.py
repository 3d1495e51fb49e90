"""A plain sequential model of the ledger rules, for small tables only.

It reads the Parquet files with pyarrow and applies the rules row by row in
id order, exactly as they are stated, with no Spark involved. Tests compare
the distributed operators with it.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq

Q12 = Decimal("1e-12")


def r12(x: Decimal) -> Decimal:
    with localcontext() as c:
        c.prec = 80
        return x.quantize(Q12, rounding=ROUND_HALF_UP)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def once(rs: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


class Ledger:
    def __init__(self, folder: str):
        self.accounts = {r["account_id"]: r for r in rows(folder, "account")}
        fees = {r["status_code"]: r["fee_rate"] for r in rows(folder, "fee_rate")}
        status = [r for r in once(rows(folder, "client_status"), "client_status_id") if r["client_id"] is not None]
        latest = {}
        for r in sorted(status, key=lambda r: r["client_status_id"]):
            latest[r["client_id"]] = r
        self.fee_rate = {c: fees.get(r["status_code"]) for c, r in latest.items()}
        self.f = {c: (None if rate is None else 1 + Decimal(repr(rate)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                      * Decimal("0.01")) for c, rate in self.fee_rate.items()}
        self.receiving = {}
        for aid in sorted(self.accounts):
            a = self.accounts[aid]
            if a["client_id"] is not None and a["currency_id"] is not None:
                self.receiving.setdefault((a["client_id"], a["currency_id"]), aid)
        self.balance = {aid: [a["balance_amt"], a["frozen_balance_amt"]] for aid, a in self.accounts.items()}
        for t in once(rows(folder, "transfer_operation"), "operation_id"):
            if t["operation_code"] in ("REPLENISHMENT", "WITHDRAWAL") and t["account_id"] in self.accounts:
                sign = 1 if t["operation_code"] == "REPLENISHMENT" else -1
                self.balance[t["account_id"]][0] += sign * t["operation_amt"]
        self.after_transfers = {k: list(v) for k, v in self.balance.items()}
        self.orders = {}
        for o in once(rows(folder, "trade_order"), "order_id"):
            if (o["order_type_code"] in ("BUY", "SELL") and o["order_amt"] is not None and o["order_amt"] > 0
                    and o["price_rate"] is not None and o["price_rate"] > 0 and o["account_id"] in self.accounts):
                o = dict(o)
                o["client_id"] = self.accounts[o["account_id"]]["client_id"]
                self.orders[o["order_id"]] = o
        self.trades = once(rows(folder, "trade"), "transaction_id")

    def reserve(self, o: dict) -> Decimal | None:
        f = self.f.get(o["client_id"])
        if o["client_id"] is None or f is None:
            return None
        base = o["order_amt"] * f
        return r12(base * o["price_rate"]) if o["order_type_code"] == "BUY" else r12(base)

    def admit(self, own_funds_only: bool = False) -> dict[int, dict]:
        out = {}
        for oid in sorted(self.orders):
            o = self.orders[oid]
            res = self.reserve(o)
            own = o["account_id"]
            recv = self.receiving.get((o["client_id"], o["order_currency_id"]))
            tested = recv if o["order_type_code"] == "BUY" and not own_funds_only else own
            reason = None
            if res is None:
                reason = "no_status"
            elif recv is None:
                reason = "no_receiving_account"
            elif res > self.balance[tested][0]:
                reason = "insufficient"
            elif res > self.balance[own][0]:
                reason = "overdraft"
            if reason is None:
                self.balance[own][0] -= res
                self.balance[own][1] += res
            out[oid] = {"decision": "ACTIVE" if reason is None else "DENIED", "reason": reason, "reserve_amt": res,
                        "own_balance_after": self.balance[own][0], "own_frozen_after": self.balance[own][1]}
        return out

    def order_versions(self) -> list[tuple]:
        """(order_id, seq, status, valid_from, valid_to) of every order's versions."""
        decisions, traded, out = self.admit(), defaultdict(list), []
        for t in sorted(self.trades, key=lambda t: t["transaction_id"]):
            for oid in {t["order_a_id"], t["order_b_id"]}:
                traded[oid].append(("COMPLETED", t["transaction_dttm"]))
        for oid, o in self.orders.items():
            placed = o["order_dttm"]
            starts = [("PENDING", placed), (decisions[oid]["decision"], placed and placed + timedelta(seconds=5)), *traded[oid]]
            ends = [start for _, start in starts[1:]] + [None]
            out += [(oid, seq, code, start, end) for seq, ((code, start), end) in enumerate(zip(starts, ends), 1)]
        return out

    def settle(self) -> list[tuple]:
        postings = []
        for t in sorted(self.trades, key=lambda t: t["transaction_id"]):
            b, s = self.orders.get(t["order_a_id"]), self.orders.get(t["order_b_id"])
            if b is None or s is None:
                continue
            fb, fs = self.f.get(b["client_id"]), self.f.get(s["client_id"])
            rb = self.receiving.get((b["client_id"], b["order_currency_id"]))
            rs = self.receiving.get((s["client_id"], s["order_currency_id"]))
            tid = t["transaction_id"]
            if fb is not None:
                postings.append((tid, "buyer_release", b["account_id"], Decimal(0),
                                 -r12(r12(b["order_amt"] * fb) * b["price_rate"])))
            if rb is not None:
                postings.append((tid, "buyer_credit", rb, b["order_amt"], Decimal(0)))
            if fs is not None:
                postings.append((tid, "seller_release", s["account_id"], Decimal(0), -r12(s["order_amt"] * fs)))
            if rs is not None:
                postings.append((tid, "seller_credit", rs, r12(s["order_amt"] * s["price_rate"]), Decimal(0)))
        return postings

    def replay(self) -> dict[int, list[Decimal]]:
        self.admit()
        final = {k: list(v) for k, v in self.balance.items()}
        for _, _, aid, db, dfz in self.settle():
            final[aid][0] += db
            final[aid][1] += dfz
        return final


def match(book: list[dict], max_rounds: int | None) -> set[tuple]:
    """(bid id, ask id, round) of the k-th best bid against the k-th best ask per group while they cross."""
    groups = defaultdict(lambda: ([], []))
    for o in book:
        g = groups[(o["base_currency_id"], o["quote_currency_id"], o["order_amt"])]
        (g[0] if o["order_type_code"] == "BUY" else g[1]).append(o)
    out = set()
    for bids, asks in groups.values():
        bids.sort(key=lambda o: (-o["price_rate"], o["order_dttm"], o["order_id"]))
        asks.sort(key=lambda o: (o["price_rate"], o["order_dttm"], o["order_id"]))
        for k, (b, a) in enumerate(zip(bids, asks), start=1):
            if max_rounds is not None and k > max_rounds:
                break
            if b["price_rate"] < a["price_rate"]:
                break
            out.add((b["order_id"], a["order_id"], k))
    return out


def replay_batches(folder: str, cutoffs: dict[str, int], batches=(False, True)) -> dict[int, list[Decimal]]:
    """Replay ids up to the cutoffs, then the rest, each batch in the ledger's phases."""
    full = Ledger(folder)
    keys = {"client_status": "client_status_id", "transfer_operation": "operation_id",
            "trade_order": "order_id", "trade": "transaction_id"}
    raw = {t: once(rows(folder, t), k) for t, k in keys.items()}
    fees = {r["status_code"]: r["fee_rate"] for r in rows(folder, "fee_rate")}
    balance = {aid: [a["balance_amt"], a["frozen_balance_amt"]] for aid, a in full.accounts.items()}
    all_orders = dict(full.orders)
    latest: dict = {}
    known: dict = {}
    for later in batches:
        pick = {t: [r for r in rs if (r[keys[t]] > cutoffs[t]) == later] for t, rs in raw.items()}
        for r in sorted(pick["client_status"], key=lambda r: r["client_status_id"]):
            if r["client_id"] is not None:
                latest[r["client_id"]] = r
        led = full
        led.f = {}
        for c, r in latest.items():
            rate = fees.get(r["status_code"])
            led.f[c] = None if rate is None else 1 + Decimal(repr(rate)).quantize(
                Decimal("0.01"), ROUND_HALF_UP) * Decimal("0.01")
        for t in pick["transfer_operation"]:
            if t["operation_code"] in ("REPLENISHMENT", "WITHDRAWAL") and t["account_id"] in balance:
                balance[t["account_id"]][0] += (1 if t["operation_code"] == "REPLENISHMENT" else -1) * t["operation_amt"]
        batch_orders = {oid: o for oid, o in all_orders.items()
                        if (oid > cutoffs["trade_order"]) == later}
        led.balance = balance
        led.orders = batch_orders
        led.admit()
        known.update(batch_orders)
        led.orders = known
        led.trades = pick["trade"]
        for _, _, aid, db, dfz in led.settle():
            balance[aid][0] += db
            balance[aid][1] += dfz
    return balance
