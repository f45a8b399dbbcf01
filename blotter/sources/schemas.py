"""Declared schemas of the raw public-safety tables, as the load jobs receive them.

Reading with a declared schema avoids an inference pass over the data and
keeps types stable when a file happens to hold only NULLs in some column.
Schemas are DDL strings, which every Spark reader and ``createDataFrame`` accept.
"""

from blotter.rules import STOP_FLAGS

SHOOTING_INCIDENTS = (
    "INCIDENT_KEY bigint, OCCUR_DATE string, OCCUR_TIME string, BORO string, "
    "LOC_OF_OCCUR_DESC string, PRECINCT bigint, JURISDICTION_CODE bigint, "
    "LOC_CLASSFCTN_DESC string, LOCATION_DESC string, STATISTICAL_MURDER_FLAG string, "
    "PERP_AGE_GROUP string, PERP_SEX string, PERP_RACE string, VIC_AGE_GROUP string, "
    "VIC_SEX string, VIC_RACE string, X_COORD_CD string, Y_COORD_CD string, "
    "Latitude double, Longitude double, Lon_Lat string"
)

STOP_REPORTS = (
    "STOP_ID bigint, STOP_FRISK_DATE date, STOP_FRISK_TIME string, YEAR2 bigint, "
    "MONTH2 string, DAY2 string, STOP_WAS_INITIATED string, ISSUING_OFFICER_RANK string, "
    "ISSUING_OFFICER_COMMAND_CODE bigint, OBSERVED_DURATION_MINUTES bigint, "
    "SUSPECTED_CRIME_DESCRIPTION string, STOP_DURATION_MINUTES bigint, "
    "SUSPECT_ARRESTED_FLAG string, SUMMONS_ISSUED_FLAG string, "
    + "".join(f"{flag} string, " for flag in STOP_FLAGS)
    + "DEMEANOR_OF_PERSON_STOPPED string, SUSPECT_REPORTED_AGE string, SUSPECT_SEX string, "
    "SUSPECT_RACE_DESCRIPTION string, SUSPECT_HEIGHT string, SUSPECT_WEIGHT string, "
    "SUSPECT_BODY_BUILD_TYPE string, STOP_LOCATION_PRECINCT bigint, "
    "STOP_LOCATION_SECTOR_CODE string, STOP_LOCATION_X bigint, STOP_LOCATION_Y bigint, "
    "STOP_LOCATION_STREET_NAME string, STOP_LOCATION_PATROL_BORO_NAME string, "
    "STOP_LOCATION_BORO_NAME string, ingested_at timestamp_ntz"
)

FORCE_INCIDENTS = (
    "TRI_Incident_Number bigint, ForceType string, Occurrence_Date string, Incident_Pct bigint, "
    "Patrol_Borough string, YearMonthShort string, BasisForEncounter string, "
    "ingested_at timestamp_ntz"
)

FORCE_SUBJECTS = (
    "TRI_Incident_Number bigint, Subject_Injured string, Subject_Injury_Level string, "
    "Subject_Used_Force string, Subject_Age string, Subject_Gender string, Subject_Race string, "
    "Force_Against_MOS string, ingested_at timestamp_ntz"
)

SENTIMENT_LEXICON = "word string, weight int"

STOP_WORKBOOKS = "workbook_id bigint, file_name string, content binary"

RAW_TABLES = {
    "shooting_incidents": SHOOTING_INCIDENTS,
    "stop_reports": STOP_REPORTS,
    "force_incidents": FORCE_INCIDENTS,
    "force_subjects": FORCE_SUBJECTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_workbooks": STOP_WORKBOOKS,
}
