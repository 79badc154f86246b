"""Audience labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels used by most facts, and the singular spelling of the platform fact.
PLURAL_LABELS = ("Free Users", "Paid Users")
SINGULAR_LABELS = ("Free User", "Paid User")


def user_type(audience_name: Column | str = "audience_name", labels=PLURAL_LABELS) -> Column:
    """Free or paid, read from the audience name.

    An audience is free when its name contains 'Free', compared
    case-sensitively, so 'Ad-Free Plan' is free while 'freemium',
    'FREE weekend' and a null name are paid.
    """
    name = F.col(audience_name) if isinstance(audience_name, str) else audience_name
    free, paid = labels
    return F.when(name.contains("Free"), F.lit(free)).otherwise(F.lit(paid))
