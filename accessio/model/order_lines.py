"""Data model for line items with a composite key, normalized into offers and order lines.

Orders, parts and suppliers are maintained externally; loads only use them to validate foreign keys.
"""

from accessio.model.spec import Field, ForeignKey, Model, Table

ORDERS = Table(
    "orders", (Field("o_orderkey", "bigint"),), key=("o_orderkey",), called="order"
)
PART = Table("part", (Field("p_partkey", "bigint"),), key=("p_partkey",))
SUPPLIER = Table("supplier", (Field("s_suppkey", "bigint"),), key=("s_suppkey",))

OFFER = Table(
    "offer",
    (
        Field("offer_id", "bigint", nullable=False),
        Field("l_partkey", "bigint", nullable=False),
        Field("l_suppkey", "bigint", nullable=False),
    ),
    key=("offer_id",),
    natural_key=("l_partkey", "l_suppkey"),
    foreign_keys=(ForeignKey("l_partkey", PART), ForeignKey("l_suppkey", SUPPLIER)),
)

ORDER_LINE = Table(
    "order_line",
    (
        Field("l_orderkey", "bigint", nullable=False),
        Field("l_linenumber", "int", nullable=False),
        Field("l_quantity", "double"),
        Field("offer_id", "bigint", nullable=False),
    ),
    key=("l_orderkey", "l_linenumber"),
    foreign_keys=(ForeignKey("l_orderkey", ORDERS), ForeignKey("offer_id", OFFER)),
)

LINE_ITEM = Table(
    "lineitem",
    (
        Field("l_orderkey", "bigint"),
        Field("l_linenumber", "int"),
        Field("l_partkey", "bigint"),
        Field("l_suppkey", "bigint"),
        Field("l_quantity", "double"),
    ),
    key=("l_orderkey", "l_linenumber"),
)

ORDER_BOOK = Model(
    record=LINE_ITEM,
    required=("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"),
    tables=(OFFER, ORDER_LINE),
)
