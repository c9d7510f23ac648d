"""Synthetic orders and customers, and a view whose key is stable across foreign key changes."""

import random

from wakeline import ChangeLog, JoinView

SCHEMA = "seq BIGINT, order_id INT, customer_id BIGINT, total DOUBLE, name STRING, gone BOOLEAN"

LARGE_ORDERS_VIEW = JoinView(
    child="o",
    parent="c",
    foreign_key=("customer_id",),
    child_filter="total > 100",
    columns=("o.order_id", "c.name", "o.total"),
    key=("order_id",),
)

# The order is reassigned to another customer, then one with the same name, then an unknown one.
FOREIGN_KEY_CHANGES = [
    *(
        (seq, None, seq, None, name, False)
        for seq, name in enumerate(["Ada", "Bo", "Bo"])
    ),
    *(
        (10 + customer_id, 1, customer_id, 500.0, None, False)
        for customer_id in range(4)
    ),
]


def random_rows(seed):
    rng = random.Random(seed)

    def generate_row(seq):
        order_id = rng.randrange(20) if rng.random() < 0.8 else None
        total = rng.choice([50.0, 100.1, 1e300])
        name = rng.choice(["Ada", "Bo", None])
        return seq, order_id, rng.randrange(5), total, name, rng.random() < 0.1

    return [generate_row(seq) for seq in range(-100, 100)]


def sides(table):
    orders_df = table.where("order_id IS NOT NULL")
    customers_df = table.where("order_id IS NULL")
    return (
        ChangeLog.of(
            orders_df, ["order_id"], ["seq"], ["customer_id", "total"], "gone"
        ),
        ChangeLog.of(customers_df, ["customer_id"], ["seq"], ["name"], "gone"),
    )


def logs(spark, rows):
    return sides(spark.createDataFrame(rows, SCHEMA))
