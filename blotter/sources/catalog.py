"""Source table definitions: names, schemas and the mapping from columns to raw file headers."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A source table. `headers` maps columns to raw headers, in schema order; columns not in `types` are strings."""

    name: str
    headers: Mapping[str, str]
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.headers)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {self.type_of(column)}" for column in self.columns)

    def type_of(self, column: str) -> str:
        return self.types.get(column, "string")


# Incident columns in schema order, mapped to the headers used by the records system.
INCIDENT_HEADERS = {
    "dr_no": "DR_NO",
    "date_rptd": "Date Rptd",
    "date_occ": "DATE OCC",
    "area_name": "AREA NAME",
    "crm_cd_desc": "Crm Cd Desc",
    "mocodes": "Mocodes",
    "vict_age": "Vict Age",
    "premis_desc": "Premis Desc",
    "status_desc": "Status Desc",
    "address": "Address",
    "lat": "LAT",
    "lon": "LON",
}
INCIDENT_COLUMNS = tuple(INCIDENT_HEADERS)

EARLIER_EXTRACT = Table("incidents_2010s", INCIDENT_HEADERS)
LATER_EXTRACT = Table("incidents_2020s", INCIDENT_HEADERS)
EXTRACTS = (EARLIER_EXTRACT, LATER_EXTRACT)

STATIONS = Table(
    "stations",
    {"station_id": "FID", "division": "DIVISION", "x": "X", "y": "Y"},
    {"station_id": "bigint"},
)

# The MO code dictionary arrives as text lines and is stored as code and description columns.
DICTIONARY_LINES = Table("mo_code_lines", {"line": "value"})
DICTIONARY = Table(
    "mo_code_lines", {"mo_code": "MO_code", "description": "Description"}
)

INCOME = Table(
    "zip_income",
    {
        "zip_code": "Zip Code",
        "community": "Community",
        "estimated_median_income": "Estimated Median Income",
    },
)
CENSUS = Table(
    "zip_census",
    {
        "zip_code": "Zip Code",
        "total_population": "Total Population",
        "median_age": "Median Age",
        "total_households": "Total Households",
        "average_household_size": "Average Household Size",
    },
)
BLOCK_ZONES = Table("block_zips", {"lat": "LAT", "lon": "LON", "zip_code": "Zip Code"})

STATUS_UPDATES = Table(
    "status_updates",
    {
        column: column
        for column in ("update_id", "dr_no", "status_desc", "changed_at", "received_at")
    },
    {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
DELIVERED_LINES = Table(
    "incident_csv_lines",
    {column: column for column in ("file_name", "line_no", "line")},
    {"line_no": "bigint"},
)

SOURCE_NAMES = {
    table.name
    for table in (
        *EXTRACTS,
        STATIONS,
        DICTIONARY,
        INCOME,
        CENSUS,
        BLOCK_ZONES,
        STATUS_UPDATES,
        DELIVERED_LINES,
    )
}
