"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 flight columns of a raw flight file, lower-cased, in file order.
RAW_COLUMNS = [
    "year", "month", "dayofmonth", "dayofweek", "deptime", "crsdeptime", "arrtime",
    "crsarrtime", "uniquecarrier", "flightnum", "tailnum", "actualelapsedtime",
    "crselapsedtime", "airtime", "arrdelay", "depdelay", "origin", "dest", "distance",
    "taxiin", "taxiout", "cancelled", "cancellationcode", "diverted", "carrierdelay",
    "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay",
]

# Header spelling of the same columns in landed CSV files.
RAW_HEADER = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Where each raw row came from: landing file, line within it, landing time.
PROVENANCE_COLUMNS = ["landed_at", "landed_file", "line_no"]

CODE_COLUMNS = ["uniquecarrier", "origin", "dest", "cancellationcode"]
TEXT_COLUMNS = CODE_COLUMNS + ["tailnum"]
FLAG_COLUMNS = ["cancelled", "diverted"]
INT_COLUMNS = [c for c in RAW_COLUMNS if c not in TEXT_COLUMNS + FLAG_COLUMNS]
CAUSE_COLUMNS = ["carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay"]
ZERO_FILL_COLUMNS = ["arrdelay", "depdelay"] + CAUSE_COLUMNS

FLIGHT_KEY = ["flightdate", "flightnum", "origin", "dest"]
PARTITION_COLUMNS = ["year", "month"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

PROCESSED_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("dayofmonth", T.IntegerType()),
    T.StructField("dayofweek", T.IntegerType()),
    T.StructField("flightdate", T.DateType()),
    T.StructField("uniquecarrier", T.StringType()),
    T.StructField("flightnum", T.IntegerType()),
    T.StructField("tailnum", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("deptime", T.IntegerType()),
    T.StructField("crsdeptime", T.IntegerType()),
    T.StructField("arrtime", T.IntegerType()),
    T.StructField("crsarrtime", T.IntegerType()),
    T.StructField("actualelapsedtime", T.IntegerType()),
    T.StructField("crselapsedtime", T.IntegerType()),
    T.StructField("airtime", T.IntegerType()),
    T.StructField("arrdelay", T.IntegerType()),
    T.StructField("depdelay", T.IntegerType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("taxiin", T.IntegerType()),
    T.StructField("taxiout", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("cancellationcode", T.StringType()),
    T.StructField("diverted", T.BooleanType()),
    T.StructField("carrierdelay", T.IntegerType()),
    T.StructField("weatherdelay", T.IntegerType()),
    T.StructField("nasdelay", T.IntegerType()),
    T.StructField("securitydelay", T.IntegerType()),
    T.StructField("lateaircraftdelay", T.IntegerType()),
    T.StructField("dep_scheduled_ts", T.TimestampNTZType()),
    T.StructField("isdelayed", T.BooleanType()),
    T.StructField("totaldelay", T.IntegerType()),
])
PROCESSED_COLUMNS = PROCESSED_SCHEMA.fieldNames()

# Ten fields of a flight event as the producer writes it; the first eight are required.
EVENT_FIELDS = ["flightdate", "uniquecarrier", "flightnum", "origin", "dest",
                "depdelay", "arrdelay", "distance", "cancelled", "diverted"]
REQUIRED_EVENT_FIELDS = EVENT_FIELDS[:8]
MEASURE_FIELDS = ["depdelay", "arrdelay", "distance"]
# Repeated in alerts and audit rows as they were received.
ECHOED_FIELDS = EVENT_FIELDS[:5]

EVENT_SCHEMA = T.StructType([
    T.StructField("flightdate", T.StringType()),
    T.StructField("uniquecarrier", T.StringType()),
    T.StructField("flightnum", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("depdelay", T.DoubleType()),
    T.StructField("arrdelay", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("diverted", T.IntegerType()),
])

KINESIS_RECORD = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("approximate_arrival_ts", T.TimestampType()),
])

EVENT_BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(T.StructType([T.StructField("kinesis", KINESIS_RECORD)]))),
])

# Outcomes of one delivered record.
PROCESSED, BAD_DQ, FAILED = "processed", "bad_dq", "failed"

# Alert types, in the order the classifier tests them.
SEVERE_DEPARTURE_DELAY = "SEVERE_DEPARTURE_DELAY"
SEVERE_ARRIVAL_DELAY = "SEVERE_ARRIVAL_DELAY"
PERSISTENT_ROUTE_DELAY = "PERSISTENT_ROUTE_DELAY"

ALERT_FIELDS = ["alert_type", "flightdate", "uniquecarrier", "flightnum", "origin", "dest",
                "depdelay", "arrdelay", "distance", "generated_at_utc", "message"]

RAW_RECORD_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField("landed_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])
