"""Business definitions shared by the reports: case statuses, offence and weapon keywords, and age bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from blotter.functions import ColumnOrName, as_column
from blotter.functions.numeric import bucketize

# Case status values as they appear in the records system.
CLOSED_STATUSES = ("Adult Arrest", "Adult Other", "Juv Arrest", "Juv Other")
JUVENILE_STATUSES = ("Juv Arrest", "Juv Other")
OPEN_STATUSES = ("Invest Cont", "UNK")

# Keywords matched against offence and modus operandi (MO) descriptions.
ASSAULT_KEYWORD = "aggravated assault"
BURGLARY_KEYWORD = "burglary"
WEAPON_KEYWORDS = ("gun", "weapon")

# Published labels for children, young adults, adults and the elderly, and the lower bounds of the last three bands.
AGE_LABELS = ("Παιδιά", "Νεαροί ενήλικοι", "Ενήλικοι", "Ηλικιωμένοι")
AGE_EDGES = (18, 25, 65)


def is_closed(
    status: ColumnOrName = "status_desc",
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> Column:
    """Check whether the status exactly matches a closed status. Misspelt and null statuses count as open."""
    return coalesce(as_column(status).isin(*closed_statuses), lit(False))


def age_group(
    age: ColumnOrName,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> Column:
    """Map an age in whole years to its band. Zero and negative ages fall in the first band; null stays null."""
    return bucketize(age, edges, labels)
