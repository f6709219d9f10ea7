"""Schemas of the raw tables. Trip timestamps are in local wall-clock time; weather timestamps are in GMT."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")
ZONE_ID_OF = {"pickup": "pulocationid", "dropoff": "dolocationid"}
POINT = ("latitude", "longitude")
READINGS = ("temperature", "precipitation")
CITY_TIME_ZONE = "America/New_York"

# Columns recorded by the taxi meter. There is no trip ID.
METER_COLUMNS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIP_COLUMNS = {**METER_COLUMNS, "file_month": "string"}

# Trip columns used downstream of the bronze layer.
TRIP_FACTS = (PICKUP, DROPOFF, "passenger_count", "trip_distance", "total_amount")

# The charges that add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

ZONE_COLUMNS = {
    "location_id": "bigint",
    "zone": "string",
    "borough": "string",
    "shape_length": "double",
    "shape_area": "double",
    "the_geom": "string",
}

# Element types of the arrays under "hourly" in a weather response.
WEATHER_LISTS = {
    "time": "string",
    "temperature_2m": "double",
    "precipitation": "double",
}
HOURLY_TYPE = f"struct<{', '.join(f'{name}: array<{data_type}>' for name, data_type in WEATHER_LISTS.items())}>"

RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
}
WEATHER_DOCUMENT_COLUMNS = {
    **RESPONSE_COLUMNS,
    "start_date": "date",
    "end_date": "date",
    "hourly": HOURLY_TYPE,
}
POINT_HOUR_COLUMNS = {
    **dict.fromkeys(POINT, "double"),
    "observation_time": "timestamp_ntz",
    **dict.fromkeys(READINGS, "double"),
}

_LIST_KEY = {"parent_id": "string", "list_idx": "bigint"}

SOURCE_TABLES = {
    "taxi_trips": TRIP_COLUMNS,
    "trip_reissues": {"service_day": "date", "revision": "int", **METER_COLUMNS},
    "taxi_zones": ZONE_COLUMNS,
    "zone_csv_lines": {"line_no": "bigint", "line": "string"},
    "weather_docs": WEATHER_DOCUMENT_COLUMNS,
    "weather_json": {**RESPONSE_COLUMNS, "body": "string"},
    "weather_times": {**_LIST_KEY, "value": "string"},
    "weather_temperatures": {**_LIST_KEY, "value": "double"},
    "weather_precipitations": {**_LIST_KEY, "value": "double"},
}
