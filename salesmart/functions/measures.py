"""The one definition of each derived amount and ratio. Money stays decimal throughout."""

TOTAL_TYPE = "decimal(16,2)"

# Tax is no part of net sales. Under ANSI mode an amount that overflows its type is an error.
GROSS_SALES = "CAST(quantity * unit_price AS decimal(14,2))"
NET_SALES = f"CAST({GROSS_SALES} - discount_amount AS decimal(14,2))"
TOTAL_COST = "CAST(quantity * unit_cost AS decimal(14,2))"
GROSS_PROFIT = "CAST(net_sales_amount - total_cost_amount AS decimal(14,2))"

INVENTORY_VALUE = "CAST(quantity_on_hand * unit_cost AS decimal(14,2))"
IS_STOCKOUT = "(quantity_on_hand = 0)"
IS_BELOW_REORDER_POINT = "(quantity_on_hand <= reorder_point)"


def to_money(amount: str) -> str:
    """An amount in the type of a total."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def total(amount: str) -> str:
    """The sum of an amount, 0 when there is nothing to add."""
    return to_money(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, denominator: str, sql_type: str) -> str:
    """A quotient rounded to ``sql_type``, halves away from zero; null for a divisor of 0.

    The operand types leave the quotient 18 decimals, where wider ones would have it cut to 6 and
    so rounded twice.
    """
    operands = (
        f"CAST({numerator} AS decimal(20,2)), CAST({denominator} AS decimal(20,2))"
    )
    return f"CAST(try_divide({operands}) AS {sql_type})"


def margin(profit: str, net_sales: str) -> str:
    """Profit as a fraction of net sales, to four places."""
    return ratio(profit, net_sales, "decimal(18,4)")


def percent_change(value: str, base: str) -> str:
    """How far ``value`` lies above ``base``, in percent to two places."""
    return f"CAST({ratio(f'{value} - {base}', base, 'decimal(20,4)')} * 100 AS decimal(18,2))"


def average_stock(quantity: str) -> str:
    """The mean of stock positions to one place. Stock is averaged over days, never added up."""
    return ratio(f"sum({quantity})", f"count({quantity})", "decimal(12,1)")
