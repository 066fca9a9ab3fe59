"""A small hand-made warehouse with hand-worked answers.

All rows are made up for the tests. They cover a NULL bike type, a start time
that does not parse, a rider id with no rider, a station id with no station,
two stations sharing a name, a ride past midnight, a negative duration and a
payment whose date does not parse.
"""

from ridemart.model import BRONZE
from ridemart.plans.star import Feeds

TRIPS = [
    ("T1", "classic", "01/03/2021 08:05", "01/03/2021 08:15", "S1", "S3", "1"),
    ("T2", "classic", "02/03/2021 08:30", "02/03/2021 08:40", "S2", "S3", "1"),
    ("T3", "electric", "07/03/2022 23:50", "08/03/2022 00:15", "S3", "S1", "1"),
    ("T4", "docked", "02/04/2021 12:00", "02/04/2021 12:30", "S9", "S2", "2"),
    ("T5", "classic", "03/04/2021 12:10", "03/04/2021 12:05", "S1", "S1", "3"),
    ("T6", None, "bad", "03/04/2021 12:30", "S3", "S3", "99"),
    ("T7", "classic", "02/03/2021 12:00", "02/03/2021 12:05", "S3", "S3", "1"),
]

PAYMENTS = [
    ("1", "2020-01-01", "9.00", "1"),
    ("2", "2021-01-01", "11.00", "1"),
    ("3", "2021-01-15", "4.00", "2"),
    ("4", "2021-04-01", "6.50", "2"),
    ("5", "bad", "2.25", "99"),
]

RIDERS = [
    ("1", "Ada", "One", "1 Main St, Unit 2", "2000-03-05", "2019-01-10", None, "True"),
    ("2", "Bo", "Two", "2 Oak Ave", "1990-12-31", "2020-01-01", "2021-06-01", "False"),
    ("3", "Cy", "Three", "3 Elm Rd", "1985-06-15", "2018-06-14", None, "True"),
]

STATIONS = [
    ("S1", "Harbor", "-87.5", "41.75"),
    ("S2", "Harbor", "-87.25", "41.5"),
    ("S3", "Museum", "-87.75", "42.0"),
]


def raw_feeds(spark) -> Feeds:
    return Feeds(
        trips=spark.createDataFrame(TRIPS, BRONZE["trips"]),
        payments=spark.createDataFrame(PAYMENTS, BRONZE["payments"]),
        riders=spark.createDataFrame(RIDERS, BRONZE["riders"]),
        stations=spark.createDataFrame(STATIONS, BRONZE["stations"]),
    )
