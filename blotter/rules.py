"""Cleaning rule values for the three public-safety datasets.

Rules are plain data. The functions in :mod:`blotter.functions.cleaning`
compile each rule into a single Spark column expression, so adding or
changing a value here never changes the shape of a plan.
"""

# Placeholder tokens that shooting cleaning turns into NULL (whole-value match).
SHOOTING_PLACEHOLDERS = ("(null)", "Nan", "NONE", "nan", "U", "UNKNOWN")

# Placeholder tokens that stop cleaning turns into NULL (whole-value match).
STOP_PLACEHOLDERS = ("(null)", "NaN", "(", "NULL", "(nu", "#N/A")

# Age-group codes that are not age groups in the shooting records.
SHOOTING_INVALID_AGE_GROUPS = ("224", "1020", "940", "1022")

# Subject gender code meaning "unknown" in the force subject records.
FORCE_UNKNOWN_GENDER = ("UNK",)

# Race spellings unified in the shooting records.
SHOOTING_RACE_RECODE = {"ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER"}

# Sex codes expanded in the shooting records.
SHOOTING_SEX_RECODE = {"M": "MALE", "F": "FEMALE"}

# Race spellings unified in the stop records.
STOP_RACE_RECODE = {
    "ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER",
    "ASIAN/PAC.ISL": "ASIAN/PACIFIC ISLANDER",
    "AMER IND": "AMERICAN INDIAN/ALASKAN NATIVE",
    "AMERICAN INDIAN/ALASKAN N": "AMERICAN INDIAN/ALASKAN NATIVE",
    "MIDDLE EASTERN/SOUTHWEST": "MIDDLE EASTERN/SOUTHWEST ASIAN",
}

# Race spellings unified in the force subject records.
FORCE_RACE_RECODE = {
    "ASIAN": "ASIAN/PACIFIC ISLANDER",
    "AMER INDIAN": "AMERICAN INDIAN/ALASKAN NATIVE",
}

# Patrol-borough codes folded into the five boroughs.
PATROL_BOROUGH_RECODE = {
    "PBBX": "BRONX",
    "PBSI": "STATEN ISLAND",
    "PBMN": "MANHATTAN",
    "PBMS": "MANHATTAN",
    "PBBN": "BROOKLYN",
    "PBBS": "BROOKLYN",
    "PBQN": "QUEENS",
    "PBQS": "QUEENS",
}

# The stop records also carry one truncated borough name in the patrol column.
STOP_PATROL_BOROUGH_RECODE = {**PATROL_BOROUGH_RECODE, "STATEN IS": "STATEN ISLAND"}

# The five boroughs, in alphabetical order.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# English month names in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The 33 yes/no columns of a stop report that cleaning turns into 1/0.
STOP_FLAGS = (
    "FRISKED_FLAG", "SEARCHED_FLAG", "ASK_FOR_CONSENT_FLG", "CONSENT_GIVEN_FLG",
    "OTHER_CONTRABAND_FLAG", "FIREARM_FLAG", "KNIFE_CUTTER_FLAG", "OTHER_WEAPON_FLAG",
    "WEAPON_FOUND_FLAG", "PHYSICAL_FORCE_CEW_FLAG", "PHYSICAL_FORCE_DRAW_POINT_FIREARM_FLAG",
    "PHYSICAL_FORCE_HANDCUFF_SUSPECT_FLAG", "PHYSICAL_FORCE_OC_SPRAY_USED_FLAG",
    "PHYSICAL_FORCE_OTHER_FLAG", "PHYSICAL_FORCE_RESTRAINT_USED_FLAG",
    "PHYSICAL_FORCE_VERBAL_INSTRUCTION_FLAG", "PHYSICAL_FORCE_WEAPON_IMPACT_FLAG",
    "BACKROUND_CIRCUMSTANCES_VIOLENT_CRIME_FLAG",
    "BACKROUND_CIRCUMSTANCES_SUSPECT_KNOWN_TO_CARRY_WEAPON_FLAG",
    "SUSPECTS_ACTIONS_CASING_FLAG", "SUSPECTS_ACTIONS_CONCEALED_POSSESSION_WEAPON_FLAG",
    "SUSPECTS_ACTIONS_DECRIPTION_FLAG", "SUSPECTS_ACTIONS_DRUG_TRANSACTIONS_FLAG",
    "SUSPECTS_ACTIONS_IDENTIFY_CRIME_PATTERN_FLAG", "SUSPECTS_ACTIONS_LOOKOUT_FLAG",
    "SUSPECTS_ACTIONS_OTHER_FLAG", "SUSPECTS_ACTIONS_PROXIMITY_TO_SCENE_FLAG",
    "SEARCH_BASIS_ADMISSION_FLAG", "SEARCH_BASIS_CONSENT_FLAG", "SEARCH_BASIS_HARD_OBJECT_FLAG",
    "SEARCH_BASIS_INCIDENTAL_TO_ARREST_FLAG", "SEARCH_BASIS_OTHER_FLAG", "SEARCH_BASIS_OUTLINE_FLAG",
)

# The eight kinds of physical force recorded on a stop report.
PHYSICAL_FORCE_FLAGS = tuple(f for f in STOP_FLAGS if f.startswith("PHYSICAL_FORCE_"))

# Columns the force cleaning removes.
FORCE_INCIDENT_DROPPED = ("YearMonthShort",)
FORCE_SUBJECT_DROPPED = ("Subject_Injured", "Subject_Injury_Level", "Subject_Used_Force")

# Words that flip the sign of the next sentiment word.
NEGATION_WORDS = ("not", "no", "never")

# Arrest model inputs, in feature-vector order, and its label.
ARREST_MODEL_INPUTS = (
    "FRISKED_FLAG", "SUSPECT_REPORTED_AGE", "SUSPECT_RACE_INDEX", "SUSPECT_SEX_INDEX",
    "OBSERVED_DURATION_MINUTES", "STOP_DURATION_MINUTES", "DEMEANOR_SENTIMENT",
)
ARREST_CATEGORIES = ("SUSPECT_RACE_DESCRIPTION", "SUSPECT_SEX")
ARREST_REQUIRED = ("SUSPECT_REPORTED_AGE", "OBSERVED_DURATION_MINUTES", "STOP_DURATION_MINUTES")
ARREST_LABEL = "SUSPECT_ARRESTED_FLAG"
