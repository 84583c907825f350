"""Column names and types of the incident export and of the cleaned table.

The Parquet copy of the export stores lower-case column names; each stands for
the export header shown beside it.  Everything in this library addresses the
columns by their export headers (``Primary Type``) or, after cleaning, by the
same headers with spaces replaced by ``_`` (``Primary_Type``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored (Parquet) column name -> export header, in export order.
EXPORT_HEADERS: dict[str, str] = {
    "id": "ID",
    "case_number": "Case Number",
    "occurred_on": "Date",
    "block": "Block",
    "iucr": "IUCR",
    "primary_type": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "community_area": "Community Area",
    "fbi_code": "FBI Code",
    "x_coordinate": "X Coordinate",
    "y_coordinate": "Y Coordinate",
    "event_year": "Year",
    "updated_on": "Updated On",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "location": "Location",
}

RAW_COLUMNS: list[str] = list(EXPORT_HEADERS.values())

# Typed schema of the export under its headers (what a typed CSV read gives).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Case Number", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Block", T.StringType()),
        T.StructField("IUCR", T.StringType()),
        T.StructField("Primary Type", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Location Description", T.StringType()),
        T.StructField("Arrest", T.BooleanType()),
        T.StructField("Domestic", T.BooleanType()),
        T.StructField("Beat", T.IntegerType()),
        T.StructField("District", T.IntegerType()),
        T.StructField("Ward", T.IntegerType()),
        T.StructField("Community Area", T.IntegerType()),
        T.StructField("FBI Code", T.StringType()),
        T.StructField("X Coordinate", T.IntegerType()),
        T.StructField("Y Coordinate", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Updated On", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Location", T.StringType()),
    ]
)

# Identifier and administrative columns the cleaning job removes.
DROPPED_COLUMNS: list[str] = ["Updated On", "ID", "Case Number", "FBI Code", "Ward", "Block"]

# The two columns whose gaps the cleaning job fills with the column's mode.
IMPUTED_COLUMNS: list[str] = ["Location Description", "Community Area"]

# Schema of the cleaned table, in column order.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("IUCR", T.StringType()),
        T.StructField("Primary_Type", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Location_Description", T.StringType()),
        T.StructField("Arrest", T.BooleanType()),
        T.StructField("Domestic", T.BooleanType()),
        T.StructField("Beat", T.IntegerType()),
        T.StructField("District", T.IntegerType()),
        T.StructField("Community_Area", T.StringType()),
        T.StructField("X_Coordinate", T.IntegerType()),
        T.StructField("Y_Coordinate", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("AM_PM", T.StringType()),
    ]
)

CLEANED_COLUMNS: list[str] = CLEANED_SCHEMA.fieldNames()

# Columns the SQL script keeps in its filtered table, in its order.
SQL_FILTERED_COLUMNS: list[str] = [
    "Date",
    "Primary Type",
    "Description",
    "Location Description",
    "Arrest",
    "Domestic",
    "Beat",
    "District",
    "Community Area",
    "Year",
    "Latitude",
    "Longitude",
    "Location",
]

# Offence categories the hotspot job looks at.
HOTSPOT_TYPES: tuple[str, ...] = ("KIDNAPPING", "ROBBERY")

COMMUNITY_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_number", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("population", T.LongType()),
        T.StructField("area_km2", T.DoubleType()),
    ]
)

IUCR_CODES_SCHEMA = T.StructType(
    [
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_description", T.StringType()),
        T.StructField("secondary_description", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)
