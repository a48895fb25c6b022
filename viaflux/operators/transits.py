"""From source lane messages to raw transit rows.

``conform_raw`` maps the fifteen source columns to their stored names and
text forms; ``with_travel_time`` derives ``Travel_Time_Second``;
``source_to_raw`` chains filter, conform and travel time. Everything is a
projection, so the whole path is one code-generated stage after the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.functions import (
    clock_text,
    date_text,
    entry_date_text,
    minute_key,
    travel_seconds,
    travel_seconds_typed,
)
from viaflux.schemas import RAW_COLUMNS, RAW_TRANSIT_COLUMNS
from viaflux.sources.lane_messages import (
    DEFAULT_LANE_LIMIT,
    DEFAULT_STATION,
    transit_filter,
)


def normalized_columns() -> dict:
    """Stored text forms of the source's dates and second counts."""
    return {
        "D_Date": date_text("d_data_c"),
        "T_Time": clock_text("t_hora_c"),
        "D_Obu_Entry_Date": entry_date_text("d_obu_data"),
        "T_Obu_Entry_Time": clock_text("t_obu_time"),
    }


def normalize_temporal(messages: DataFrame) -> DataFrame:
    """Render dates as ``yyyy-MM-dd`` and second counts as ``HH:mm:ss`` (keyed by ``indice``).

    A missing entry date becomes ``0000-00-00``; a missing time stays NULL.
    """
    cols = normalized_columns()
    return messages.select("indice", *[expr.alias(name) for name, expr in cols.items()])


def conform_raw(messages: DataFrame, keep=()) -> DataFrame:
    """Source rows as raw rows, without travel time.

    Columns map by position: message number, station, lane, date, time, key,
    route, payment, tag validity, tag payment, entry station, entry date and
    time, entry lane. The cursor and the advance flag are dropped; columns
    named in ``keep`` are carried in front.
    """
    text = normalized_columns()
    mapping = {
        "N_Message": F.col("n_mensaxe_c"),
        "N_Station": F.col("n_estacion_c"),
        "N_Lane": F.col("n_via_c"),
        "D_Date": text["D_Date"],
        "T_Time": text["T_Time"],
        "Sz_Key": F.col("sz_chave_c"),
        "N_Source": F.col("n_orixen_x"),
        "N_Destination": F.col("n_destino_x"),
        "N_Payment": F.col("n_pago_x"),
        "N_Obu_Entry_Ok": F.col("n_obu_validez_in"),
        "N_Obu_Payment": F.col("n_obu_pago"),
        "N_Obu_Entry_Station": F.col("n_obu_estacion"),
        "D_Obu_Entry_Date": text["D_Obu_Entry_Date"],
        "T_Obu_Entry_Time": text["T_Obu_Entry_Time"],
        "N_Obu_Entry_Lane": F.col("n_obu_via_entrada"),
    }
    return messages.select(*keep, *[mapping[c].alias(c) for c in RAW_TRANSIT_COLUMNS])


def travel_time_column():
    """``Travel_Time_Second`` computed from the raw columns."""
    return travel_seconds(
        "D_Date",
        "T_Time",
        "D_Obu_Entry_Date",
        "T_Obu_Entry_Time",
        "N_Obu_Entry_Ok",
        "N_Obu_Payment",
    ).alias("Travel_Time_Second")


def source_travel_column():
    """``Travel_Time_Second`` of a source row, from its typed date and second columns."""
    return travel_seconds_typed(
        "d_data_c", "t_hora_c", "d_obu_data", "t_obu_time", "n_obu_validez_in", "n_obu_pago"
    ).alias("Travel_Time_Second")


def source_raw(messages: DataFrame, keep=()) -> DataFrame:
    """Source rows as the sixteen raw columns (no filter), travel time included.

    Travel time comes from the typed columns, which equals deriving it from
    the stored texts, in the same projection as the renaming.
    """
    conformed = conform_raw(messages, keep=(*keep, source_travel_column()))
    return conformed.select(*keep, *RAW_TRANSIT_COLUMNS, "Travel_Time_Second")


def with_travel_time(raw: DataFrame, keep=()) -> DataFrame:
    """Add (or replace) ``Travel_Time_Second`` on raw transit rows."""
    return raw.select(*keep, *[F.col(c) for c in RAW_TRANSIT_COLUMNS], travel_time_column())


def source_to_raw(
    messages: DataFrame, station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT
) -> DataFrame:
    """Filter, conform and enrich source rows into the raw table's sixteen columns."""
    return source_raw(transit_filter(messages, station, lane_limit)).select(*RAW_COLUMNS)


def travel_time_by_index(messages: DataFrame) -> DataFrame:
    """Travel time of every source row, keyed by ``indice`` (no filter)."""
    return messages.select("indice", source_travel_column())


def minute_bucket(messages: DataFrame) -> DataFrame:
    """Day and ``HH:mm`` bucket of every source row; the seconds are dropped, never rounded."""
    return messages.select(
        "indice",
        date_text("d_data_c").alias("Date"),
        minute_key(clock_text("t_hora_c")).alias("Time"),
    )
