"""Explicit schemas of the source table and the two stored tables.

Nothing is inferred: every reader and writer uses these types.
"""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()

# Relational source of lane messages (one row per received message).
LANE_MESSAGES = T.StructType(
    [
        T.StructField("indice", L),
        T.StructField("n_mensaxe_c", L),
        T.StructField("n_estacion_c", L),
        T.StructField("n_via_c", L),
        T.StructField("d_data_c", T.DateType()),
        T.StructField("t_hora_c", L),
        T.StructField("sz_chave_c", S),
        T.StructField("n_orixen_x", L),
        T.StructField("n_destino_x", L),
        T.StructField("n_pago_x", L),
        T.StructField("n_obu_validez_in", L),
        T.StructField("n_obu_pago", L),
        T.StructField("n_obu_estacion", L),
        T.StructField("d_obu_data", T.DateType()),
        T.StructField("t_obu_time", L),
        T.StructField("n_obu_via_entrada", L),
        T.StructField("n_avance_x", L),
        T.StructField("ts_received", T.TimestampNTZType()),
    ]
)

# The fifteen transit columns of the source, in stored order.
SOURCE_TRANSIT_COLUMNS = [
    "n_mensaxe_c",
    "n_estacion_c",
    "n_via_c",
    "d_data_c",
    "t_hora_c",
    "sz_chave_c",
    "n_orixen_x",
    "n_destino_x",
    "n_pago_x",
    "n_obu_validez_in",
    "n_obu_pago",
    "n_obu_estacion",
    "d_obu_data",
    "t_obu_time",
    "n_obu_via_entrada",
]

# Stored raw transit table: one row per vehicle.
RAW = T.StructType(
    [
        T.StructField("N_Message", L),
        T.StructField("N_Station", L),
        T.StructField("N_Lane", L),
        T.StructField("D_Date", S),
        T.StructField("T_Time", S),
        T.StructField("Sz_Key", S),
        T.StructField("N_Source", L),
        T.StructField("N_Destination", L),
        T.StructField("N_Payment", L),
        T.StructField("N_Obu_Entry_Ok", L),
        T.StructField("N_Obu_Payment", L),
        T.StructField("N_Obu_Entry_Station", L),
        T.StructField("D_Obu_Entry_Date", S),
        T.StructField("T_Obu_Entry_Time", S),
        T.StructField("N_Obu_Entry_Lane", L),
        T.StructField("Travel_Time_Second", L),
    ]
)
RAW_COLUMNS = RAW.fieldNames()
RAW_TRANSIT_COLUMNS = RAW_COLUMNS[:15]

# Stored per-minute route rollup.
AGGR = T.StructType(
    [
        T.StructField("Source", L),
        T.StructField("Destination", L),
        T.StructField("Date", S),
        T.StructField("Time", S),
        T.StructField("AHT", L),
        T.StructField("Travel_Time", L),
    ]
)
AGGR_COLUMNS = AGGR.fieldNames()

# The rollup history as it is kept in the minute_rollups table.
MINUTE_ROLLUPS = T.StructType(
    [
        T.StructField("n_source", L),
        T.StructField("n_destination", L),
        T.StructField("d_date", S),
        T.StructField("t_time", S),
        T.StructField("aht", L),
        T.StructField("travel_time", L),
    ]
)
MINUTE_ROLLUP_COLUMNS = MINUTE_ROLLUPS.fieldNames()
