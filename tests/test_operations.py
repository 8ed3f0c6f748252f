"""Operations reports on small hand-made tables: the cases that extracts seldom hold."""

import datetime as dt
from decimal import Decimal

from larder.plans import cleaning, facts, operations

DAY = dt.datetime(2024, 3, 1)


def _at(hours, minutes=0, micros=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes, microseconds=micros)


def test_peak_load_counts_over_midnight_and_not_at_handover(spark):
    waits = [
        (1, _at(23, 50), _at(24, 10)),  # over midnight
        (1, _at(23, 55), _at(24, 0)),  # gone as the next day begins
        (1, _at(24, 10), _at(24, 20)),  # placed as the first is picked up
        (2, _at(9, 59), _at(11, 1)),
        (2, _at(10, 59, 1), _at(11, 0, 1)),
        (3, _at(5), _at(5)),
    ]
    orders = spark.createDataFrame(
        waits, "restaurant_id long, ordered_at timestamp_ntz, picked_up_at timestamp_ntz"
    )
    got = sorted(map(tuple, operations.restaurant_peak_load(orders).collect()))
    next_day = (DAY + dt.timedelta(days=1)).date()
    assert got == [
        (1, DAY.date(), 2, _at(23, 55)),
        (1, next_day, 1, _at(24)),
        (2, DAY.date(), 2, _at(10, 59, 1)),
    ]


def test_settlement_keeps_the_rate_of_the_order_and_rounds_halves_up(spark):
    rates = spark.createDataFrame(
        [
            (1, Decimal("10.00"), _at(10), "a"),
            (1, Decimal("12.50"), _at(20), "a"),
            (1, Decimal("15.00"), _at(20), "b"),
            (1, Decimal("15.00"), _at(20), "b"),
        ],
        "restaurant_id long, commission_rate decimal(5,2), updated_at timestamp_ntz, landing_run string",
    )
    orders = spark.createDataFrame(
        [(1, "DELIVERED", _at(h), Decimal("0.05" if h == 1 else "10.00")) for h in (1, 19, 20)]
        + [(1, "CANCELLED", _at(1), Decimal("99.00")), (2, "DELIVERED", _at(1), Decimal("99.00"))],
        "restaurant_id long, status string, ordered_at timestamp_ntz, items_amount decimal(10,2)",
    )
    row = operations.restaurant_settlement(orders, rates).collect()
    # 0.005 rounds to 0.01, then 10 % and 15 % of 10.00.
    assert [tuple(r)[2:] for r in row] == [(3, Decimal("20.05"), Decimal("2.51"), Decimal("17.54"))]


def test_erasure_reaches_older_rows_and_changes_nothing_when_repeated(spark):
    # Made-up people for this test.
    rows = [
        (1, " Ana ", "a@x", "1", "t", True, _at(1), "a"),
        (1, "Ana", "a@x", "1", "t", False, _at(2), "b"),
        (2, "Rui", "r@x", None, None, False, _at(1), "a"),
        (2, " Rui", "r@x", None, None, True, _at(2), "b"),
    ]
    customers = spark.createDataFrame(
        rows,
        "customer_id long, name string, email string, phone string, tax_id string, is_active boolean, "
        "updated_at timestamp_ntz, landing_run string",
    )

    def erased(df):
        return cleaning.erase_personal_data(df, "customers", cleaning.departed_customers(df))

    once = erased(customers)
    assert sorted((r.customer_id, r.name or "", r.is_active) for r in once.collect()) == [
        (1, "", False), (1, "", True), (2, " Rui", True), (2, "Rui", False),
    ]
    assert once.exceptAll(erased(once)).isEmpty() and erased(once).exceptAll(once).isEmpty()


def test_reconcile_names_every_kind_of_difference(spark):
    schema = (
        "order_id long, date_key long, status string, items_amount decimal(10,2), delivery_fee decimal(10,2), "
        "discount decimal(10,2), total_amount decimal(10,2), delivery_minutes int, rating decimal(2,1)"
    )

    def fact(order, status="DELIVERED", total="5.00", rating=None):
        return (order, 20240301, status, Decimal(5), Decimal(0), Decimal(0), Decimal(total), 3, rating)

    held = spark.createDataFrame([fact(1), fact(2), fact(3, "PREPARING")], schema)
    reloaded = spark.createDataFrame([fact(1), fact(3, total="7.00", rating=Decimal(4)), fact(4)], schema)
    got = sorted(map(tuple, facts.reconcile(held, reloaded).collect()))
    assert got == [
        (2, "gone", [], Decimal("-5.00")),
        (3, "stale", ["rating", "status", "total_amount"], Decimal("2.00")),
        (4, "missing", [], Decimal("5.00")),
    ]
