"""Pack two 32-bit integers into one long that preserves the pair's sort order.

``max`` over a struct forces a sort aggregation, while ``max`` over a long uses the much faster hash aggregation.
Arguments and results are SQL expressions.
"""

_SIGN_OFFSET = 2**31


def pack(first: str, second: str) -> str:
    return f"(shiftleft(CAST({first} AS BIGINT), 32) + ({second} + {_SIGN_OFFSET}L))"


def unpack_first_sql(packed: str) -> str:
    return f"CAST(shiftright({packed}, 32) AS INT)"


def unpack_second_sql(packed: str) -> str:
    return f"(({packed} & {2**32 - 1}L) - {_SIGN_OFFSET}L)"
