"""String helpers for customer records, kept as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Text after the first ``@`` up to the next ``@`` or the end, kept exactly.

    ``a@b.org`` gives ``b.org``, ``a@b@c`` gives ``b``, ``a@`` gives the empty string,
    and an address without ``@`` (or NULL) gives NULL. Case and blanks are kept.
    ``get`` returns NULL for a missing element instead of failing in ANSI mode.
    """
    return F.get(F.split(_as_column(email), "@"), 1)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_as_column(first), F.lit(" "), _as_column(last))
