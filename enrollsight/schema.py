"""Column names and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Enrollee id and label columns (the double underscore is the source spelling).
ID = "enrollee__id"
LABEL = "target"

# The twelve model features, in the fixed vector order every model uses.
FEATURES = [
    "city",
    "city_development_index",
    "gender",
    "relevent_experience",
    "enrolled_university",
    "education_level",
    "major_discipline",
    "experience",
    "company_size",
    "company_type",
    "last_new_job",
    "training_hours",
]

# Attributes that are codes or small whole numbers, as opposed to the two
# continuous measures (city_development_index, training_hours).
CODED_FEATURES = [
    "city",
    "gender",
    "relevent_experience",
    "enrolled_university",
    "education_level",
    "major_discipline",
    "experience",
    "company_size",
    "company_type",
    "last_new_job",
]

TRAINING_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField(LABEL, T.DoubleType())]
)

SCORING_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())] + [T.StructField(c, T.DoubleType()) for c in FEATURES]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("enroll_id", T.LongType()), T.StructField("pred", T.DoubleType())]
)

# Valid star values of a rating: 0.5 to 5.0 in steps of 0.5.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
