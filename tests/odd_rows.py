"""Rows added to the sample tables to cover the edge cases of every job.

The rows are synthetic test data, and many are deliberately corrupted.
"""

from datetime import date
from decimal import Decimal

from salesmart.sources import staging
from tests.building import (
    Row,
    channel,
    customer,
    flag,
    line,
    position,
    product,
    promotion,
    store,
)


def edge_case_rows() -> list[Row]:
    """Return all edge-case rows, including some duplicates."""
    rows = [
        *_master_rows(),
        *_reference_rows(),
        *_order_line_rows(),
        *_inventory_rows(),
    ]
    return [*rows, *rows[::7], *_flag_rows(), *_bridge_rows(), *_correction_rows()]


def _master_rows() -> list[Row]:
    return [
        customer(),
        customer(
            loaded="2025-07-01",
            loyalty_tier="Gold",
            city_name="Fir",
            signup_date="2022-01-01",
        ),
        customer(
            loaded="2025-08-16",
            loyalty_tier="Gold",
            city_name="FÍR",
            email="new@a.invalid",
        ),
        customer(loaded="2025-10-01T01:00", loyalty_tier="Bronze"),
        customer(loaded="2025-10-01T02:00"),
        customer(
            loaded="2025-10-01T03:00", loyalty_tier="Tin", signup_date="2021-02-31"
        ),
        customer("C-B", "2025-08-16", email="NEW@A.INVALID", city_name="Søby"),
        customer("C-B", "2025-11-15", city_name="Soby"),
        customer(
            "C-C", loyalty_tier=None, segment_code=" ", email="none", postal_code=""
        ),
        customer("C-D", customer_name="Name of C-C", email="none", postal_code=None),
        *(
            customer(natural_id)
            for natural_id in ("UNKNOWN", "N/A", "n/a", "\tC-A", " ", None)
        ),
        product(),
        product(loaded="2025-07-01", unit_cost="10.004", category_name="Garden"),
        product(loaded="2025-10-01", unit_cost="12", product_name="Renamed 🪚"),
        product(loaded="2025-11-15", is_active="yes"),
        product(
            "P-B", "2025-11-15", unit_cost="-0.004", category_name="ALL CATEGORIES"
        ),
        product("P-C", unit_cost="1e3"),
        product("ALL", category_name="Tied"),
        product("P-D", category_name="Tied"),
        product("N/A", unit_cost="7"),
        product(" ", list_price="-1", unit_cost="-1"),
        store(),
        store(loaded="2025-08-16", square_feet="-0", region_name=None),
        store(loaded="2025-10-01", square_feet="2147483648", region_name=""),
        store("S-B", "2025-12-31", opened_date="0000-01-01"),
        store("N/A"),
    ]


def _reference_rows() -> list[Row]:
    return [
        channel(),
        channel("CH-B", "2025-11-15", channel_name=None, channel_group=None),
        channel("N/A"),
        channel(None),
        promotion(),
        promotion(loaded="2025-08-16", discount_pct=Decimal("15")),
        promotion("PR-B", start_date=date(2019, 12, 30), end_date=date(2020, 1, 2)),
        promotion(
            "PR-C", start_date=date(2040, 1, 1), end_date=date.max, discount_pct=None
        ),
        promotion("PR-D", end_date=None),
        promotion("N/A"),
    ]


def _flag_rows() -> list[Row]:
    flag_names = ("order_status", "payment_method", "shipping_priority")
    return [
        *(flag(name, "Unknown") for name in flag_names),
        flag(" order_status", " "),
        flag("x", "y"),
    ]


def _order_line_rows() -> list[Row]:
    not_applicable = dict.fromkeys(
        ("order_status", "payment_method", "shipping_priority"), "Not Applicable"
    )
    id_columns = ("customer_id", "product_id", "store_id", "channel_id", "promotion_id")
    return [
        line(),
        line(loaded="2025-08-16", quantity="4", channel_id="CH-B", promotion_id="PR-A"),
        line(loaded="2025-10-01", quantity="N/A"),
        line("SO-B", ordered_at="2099-01-01"),
        line("SO-B", ordered_at="1999-01-01", quantity="7"),
        line("SO-C", ordered_at="0001-01-01", shipped_date="9999-12-31"),
        line(
            "SO-D",
            "2025-12-31",
            ordered_at=" 2025-07-01T23:59",
            shipped_date="2025-06-01",
        ),
        line(
            "SO-E",
            "2025-12-31",
            ordered_at="2025-11-14",
            product_id="P-B",
            shipped_date=" ",
        ),
        line(
            "SO-F",
            "2025-12-31",
            ordered_at="2025-11-15",
            product_id="P-B",
            customer_id="C-B",
        ),
        line(
            "SO-G",
            ordered_at="2024-02-29",
            shipped_date="1900-01-02",
            customer_id="C-C",
        ),
        line("SO-H", ordered_at="2023-02-28", unit_price="0", discount_amount="-1"),
        line(
            "SO-I",
            ordered_at="2025-02-28",
            store_id="S-B",
            channel_id="CH-B",
            product_id="P-C",
        ),
        line(
            "SO-J", ordered_at="2020-01-01", promotion_id="PR-B", discount_amount=None
        ),
        line(
            "SO-K",
            ordered_at="2020-01-02",
            promotion_id="PR-B",
            quantity="-3",
            discount_amount="",
        ),
        line("SO-L", ordered_at="2027-01-15", unit_price="0.005", quantity="0002"),
        line(
            "SO-M", ordered_at="2025-10-02", order_line_number="32767", is_gift=" tRuE "
        ),
        line("SO-N", product_id="ALL"),
        line("SO-O", product_id="P-D"),
        line("SO-P", **not_applicable, **dict.fromkeys(id_columns, "N/A")),
        line(
            "SO-Q",
            **not_applicable,
            **dict.fromkeys(id_columns, "UNKNOWN"),
            is_gift="1",
        ),
        line("SO-R", **dict.fromkeys(id_columns), _source_system=None),
        *(
            line("SO-S", quantity=text)
            for text in ("+1", "1\n", "\t1", "١", "1.0", "-0", None)
        ),
        *(
            line("SO-T", unit_price=text)
            for text in (".5", "5.", "9999999999.995", "-0.005")
        ),
        *(
            line("SO-U", ordered_at=text)
            for text in ("2025-2-3", "2025-02", "0000-01-01")
        ),
        line("SO-V", order_line_number="32768"),
    ]


def _inventory_rows() -> list[Row]:
    units_by_day = {
        "09-29": "5",
        "09-30": "0",
        "10-01": "-0",
        "10-02": "0",
        "10-04": "0",
        "10-05": "10",
    }
    return [
        *(
            position(f"2025-{day}", quantity_on_hand=units)
            for day, units in units_by_day.items()
        ),
        position("2025-10-05", "2025-11-15", quantity_on_hand="77"),
        position("2025-03-10", "2025-06-30", unit_cost="-2", reorder_point="x"),
        position("1999-01-01"),
        position("2099-01-01", quantity_on_hand="3"),
        *(
            position("2025-12-31", product_id=text)
            for text in ("P-X", "P-Y", None, "N/A")
        ),
        position("2025-13-01", quantity_on_hand="-1"),
        position(None),
    ]


def _bridge_rows() -> list[Row]:
    listings = [
        ("PR-A", " P-A", "S-A"),
        ("PR-B", "P-A", "S-A"),
        ("PR-C", "P-B", "S-B"),
    ] * 2
    rep_credits = [
        ("SO-A", "R-A", 1),
        ("SO-A ", "R-A", 2),
        ("SO-A", "N/A", 1),
        ("SO-B", "R-B", 0),
    ]
    return [
        *(
            (staging.PROMOTION_LISTING, listing)
            for listing in [*listings, ("N/A", None, "")]
        ),
        *((staging.ORDER_REP, credit) for credit in [*rep_credits, (None, "R-C", 5)]),
    ]


def _correction_rows() -> list[Row]:
    invalid_rows = [
        line("SO-W", quantity="two"),
        line(None, unit_price='"\\\n'),
        line("SO-X", quantity=""),
    ]
    fixes = [
        (0, "quantity", "0"),
        (0, "quantity", " 2"),
        (0, "discount_amount", None),
        (0, "_source_system", "X"),
        (1, "unit_price", "1"),
        (2, "quantity", None),
        (2, "Quantity", "5"),
    ]
    corrections = (
        {
            "correction_id": 10_000_000 + offset,
            "load_batch_id": invalid_rows[row_index][1]["_load_batch_id"],
            "source_row_num": invalid_rows[row_index][1]["_source_row_num"],
            "column_name": column,
            "new_value": value,
        }
        for offset, (row_index, column, value) in enumerate(fixes)
    )
    return [
        *invalid_rows,
        invalid_rows[0],
        *((staging.REJECT_CORRECTION, fix) for fix in corrections),
    ]
