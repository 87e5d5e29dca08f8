"""Pseudonymisation of the composite object key (group, cell).

The same rule runs on objects, events and incidents, so the hashed key still
joins across tables.  The hash is short and unsalted by default, which keeps
results comparable with earlier loads but is a pseudonym, not anonymity:
small key spaces can be enumerated, and 32-bit prefixes collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_ID = "unknown_id"  # either key part missing
SYSTEM_ID = "system_id"    # the monitoring centre's own group 0


def pseudonymize(grp: Column | str, mdm: Column | str, *, length: int = 8, salt: str = "",
                 grp_is_text: bool = False) -> Column:
    """Hashed object key: first ``length`` hex digits of SHA-256 of ``<salt><grp>-<mdm>``.

    Rules, first match wins: a NULL part gives ``unknown_id``; group 0 gives
    ``system_id`` whatever the cell; otherwise the hash of the group read as an
    integer (text that is not an integer reads as -1) and the cell as written.
    """
    g = F.col(grp) if isinstance(grp, str) else grp
    m = F.col(mdm) if isinstance(mdm, str) else mdm
    if grp_is_text:
        g_num = F.coalesce(g.try_cast(T.LongType()), F.lit(-1).cast("bigint"))
    else:
        g_num = g.cast("bigint")
    text = F.concat(F.lit(salt), g_num.cast("string"), F.lit("-"), m.cast("string"))
    hashed = F.substring(F.sha2(text, 256), 1, length)
    return (F.when(g.isNull() | m.isNull(), F.lit(UNKNOWN_ID))
            .when(g_num == 0, F.lit(SYSTEM_ID))
            .otherwise(hashed))


def is_marker(col: Column) -> Column:
    """True for the two marker values that stand in for a hash."""
    return col.isin(UNKNOWN_ID, SYSTEM_ID)
