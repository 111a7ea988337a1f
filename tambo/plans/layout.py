"""Column layout of a milk-recording workbook export.

The observation sheet carries 57 cells per row, bound to canonical names by
position because several header texts repeat. Every cell arrives as text;
cleaning gives each one of four roles: a fixed-point measure, an integer, a
calendar date, a free text (the lunar phase), or an unparsed time of day.
"""

from __future__ import annotations

# Expected header texts of the observation sheet 'Hoja1', in sheet order
# (position 1 to 57). Header 6 ends with a space in the original export.
EXPECTED_HEADERS: tuple[str, ...] = (
    "Nº de Oveja",
    "Fecha Parto",
    "Fecha control",
    "Ordeño mañana(lts)",
    "Ordeño tarde(lts)",
    "Dias ordeño ",
    "Espacio grupo",
    "Parque(Corral)",
    "Mes de parto",
    "Dia antes del control",
    "Fecha Clima",
    "Temp, media(ºC)",
    "Temp, max(ºC)",
    "Hora Temp Max",
    "Temp, min(ºC)",
    "Hora Temp Min",
    "Hum, med(%)",
    "Humedad max(%)",
    "Hora Hum Max",
    "Humedad min(%)",
    "Hora Hum Min",
    "THI",
    "Vel, viento(m/s)",
    "Dir, viento (º)",
    "Vel, max(m/s)",
    "Clasificacion velocidad",
    "Hora Vel Max",
    "Dir, Vel, max (º)",
    "Radiacion(MJ/m^2)",
    "Precipitacion(mm)",
    "Clasificacion precipitacion",
    "Calendario lunar",
    "Clasif. Cal. lunar",
    "Fecha",
    "Temp, media(ºC)",
    "Temp, max(ºC)",
    "Hora Temp Max",
    "Temp, min(ºC)",
    "Hora Temp Min",
    "Hum, med(%)",
    "Humedad max(%)",
    "Hora Hum Max",
    "Humedad min(%)",
    "Hora Hum Min",
    "ITH Ant",
    "Vel. viento(m/s)",
    "Dir, viento (º)",
    "Vel. max(m/s)",
    "Clasificacion Velocidad",
    "Hora Vel Max",
    "Vel max (º)",
    "Radiacion(º)",
    "Precipitacion(mm)",
    "Clasificacion Precipitacion",
    "Calendario lunar",
    "Clasf. Cal. lunar",
    "Leche Total",
)

# Canonical cell names of the observation sheet, in the same order.
OBSERVATION_CELLS: tuple[str, ...] = (
    "sheep_id",
    "lambing_date",
    "control_date",
    "morning_milking_liters",
    "afternoon_milking_liters",
    "days_in_milk",
    "group_space",
    "pen_id",
    "lambing_month_source",
    "date_before_control_source",
    "weather_date_source",
    "avg_temp_c",
    "max_temp_c",
    "max_temp_time_source",
    "min_temp_c",
    "min_temp_time_source",
    "avg_humidity_pct",
    "max_humidity_pct",
    "max_humidity_time_source",
    "min_humidity_pct",
    "min_humidity_time_source",
    "thi",
    "wind_speed_mps",
    "wind_direction_deg",
    "max_wind_speed_mps",
    "wind_speed_category",
    "max_wind_time_source",
    "max_wind_direction_deg",
    "radiation_mj_m2",
    "precipitation_mm",
    "precipitation_category",
    "lunar_phase",
    "lunar_phase_index",
    "previous_weather_date_source",
    "avg_temp_c_previous_day",
    "max_temp_c_previous_day",
    "max_temp_time_source_previous_day",
    "min_temp_c_previous_day",
    "min_temp_time_source_previous_day",
    "avg_humidity_pct_previous_day",
    "max_humidity_pct_previous_day",
    "max_humidity_time_source_previous_day",
    "min_humidity_pct_previous_day",
    "min_humidity_time_source_previous_day",
    "thi_previous_day",
    "wind_speed_mps_previous_day",
    "wind_direction_deg_previous_day",
    "max_wind_speed_mps_previous_day",
    "wind_speed_category_previous_day",
    "max_wind_time_source_previous_day",
    "max_wind_direction_deg_previous_day",
    "radiation_mj_m2_previous_day",
    "precipitation_mm_previous_day",
    "precipitation_category_previous_day",
    "lunar_phase_previous_day",
    "lunar_phase_index_previous_day",
    "total_milk_liters",
)

def cell_name(cell: str) -> str:
    """The name under which a cell is handed on: times of the day before end in ``_source``, as all source-only cells do."""
    suffix = "_source_previous_day"
    return cell.removesuffix(suffix) + "_previous_day_source" if cell.endswith(suffix) else cell


OBSERVATION_SHEET = "Hoja1"
LOOKUP_SHEET = "CODIGOS ANIMALES"
REQUIRED_SHEETS = (OBSERVATION_SHEET, LOOKUP_SHEET)

# Same-day weather measures; each has a twin suffixed '_previous_day'.
WEATHER_MEASURES: tuple[str, ...] = (
    "avg_temp_c",
    "max_temp_c",
    "min_temp_c",
    "avg_humidity_pct",
    "max_humidity_pct",
    "min_humidity_pct",
    "thi",
    "wind_speed_mps",
    "wind_direction_deg",
    "max_wind_speed_mps",
    "max_wind_direction_deg",
    "radiation_mj_m2",
    "precipitation_mm",
)
LITRE_MEASURES = ("morning_milking_liters", "afternoon_milking_liters", "total_milk_liters")

# The 29 fixed-point measures, in the order of the clean table and the fact.
MEASURE_CELLS: tuple[str, ...] = (
    LITRE_MEASURES
    + WEATHER_MEASURES
    + tuple(f"{name}_previous_day" for name in WEATHER_MEASURES)
)

# The 11 integer cells; only group_space may be missing.
INTEGER_CELLS: tuple[str, ...] = (
    "sheep_id",
    "days_in_milk",
    "group_space",
    "pen_id",
    "lambing_month_source",
    "wind_speed_category",
    "precipitation_category",
    "lunar_phase_index",
    "wind_speed_category_previous_day",
    "precipitation_category_previous_day",
    "lunar_phase_index_previous_day",
)

DATE_CELLS: tuple[str, ...] = (
    "lambing_date",
    "control_date",
    "date_before_control_source",
    "weather_date_source",
    "previous_weather_date_source",
)

TEXT_CELLS: tuple[str, ...] = ("lunar_phase", "lunar_phase_previous_day")

TIME_CELLS: tuple[str, ...] = tuple(c for c in OBSERVATION_CELLS if "_time_" in c)

TYPED_CELLS: tuple[str, ...] = MEASURE_CELLS + INTEGER_CELLS + DATE_CELLS + TEXT_CELLS
OPTIONAL_CELLS = ("group_space",)
REQUIRED_CELLS: tuple[str, ...] = tuple(c for c in OBSERVATION_CELLS if c in TYPED_CELLS and c not in OPTIONAL_CELLS)

# Inclusive bounds checked on clean values; columns not listed are unbounded.
NON_NEGATIVE_CELLS: tuple[str, ...] = LITRE_MEASURES + ("days_in_milk",) + tuple(
    f"{name}{suffix}"
    for suffix in ("", "_previous_day")
    for name in ("wind_speed_mps", "max_wind_speed_mps", "radiation_mj_m2", "precipitation_mm")
)
PERCENT_CELLS: tuple[str, ...] = tuple(
    f"{name}{suffix}"
    for suffix in ("", "_previous_day")
    for name in ("avg_humidity_pct", "max_humidity_pct", "min_humidity_pct")
)
DIRECTION_CELLS: tuple[str, ...] = tuple(
    f"{name}{suffix}"
    for suffix in ("", "_previous_day")
    for name in ("wind_direction_deg", "max_wind_direction_deg")
)
RANGE_RULES: tuple[tuple[str, float, float | None], ...] = (
    tuple((c, 0, None) for c in NON_NEGATIVE_CELLS)
    + tuple((c, 0, 100) for c in PERCENT_CELLS)
    + tuple((c, 0, 360) for c in DIRECTION_CELLS)
)

# Column order of the clean observation table.
CLEAN_INTEGER_ORDER: tuple[str, ...] = (
    "sheep_id",
    "lambing_date",
    "control_date",
    "days_in_milk",
    "group_space",
    "has_missing_group_space",
    "pen_id",
    "lambing_month_source",
    "date_before_control_source",
    "weather_date_source",
    "previous_weather_date_source",
    "wind_speed_category",
    "precipitation_category",
    "lunar_phase",
    "lunar_phase_index",
    "wind_speed_category_previous_day",
    "precipitation_category_previous_day",
    "lunar_phase_previous_day",
    "lunar_phase_index_previous_day",
)
CLEAN_COLUMNS: tuple[str, ...] = ("source_file", "sheet_row") + CLEAN_INTEGER_ORDER + MEASURE_CELLS

# Foreign-key roles of the fact, with the dimension table and key each points to.
FACT_ROLES: tuple[tuple[str, str, str], ...] = (
    ("sheep_key", "dim_sheep", "sheep_key"),
    ("control_date_key", "dim_date", "date_key"),
    ("lambing_date_key", "dim_date", "date_key"),
    ("lactation_stage_key", "dim_lactation_stage", "lactation_stage_key"),
    ("management_key", "dim_management", "management_key"),
    ("current_weather_condition_key", "dim_weather_condition", "weather_condition_key"),
    ("previous_weather_condition_key", "dim_weather_condition", "weather_condition_key"),
    ("current_lunar_key", "dim_lunar", "lunar_key"),
    ("previous_lunar_key", "dim_lunar", "lunar_key"),
    ("data_quality_key", "dim_data_quality", "data_quality_key"),
)

FACT_COLUMNS: tuple[str, ...] = (
    "milk_control_key",
    "source_file",
    "source_row_number",
    "sheep_key",
    "control_date_key",
    "lambing_date_key",
    "lactation_stage_key",
    "management_key",
    "current_weather_condition_key",
    "previous_weather_condition_key",
    "current_lunar_key",
    "previous_lunar_key",
    "data_quality_key",
    "days_in_milk",
) + MEASURE_CELLS

STAR_TABLES: tuple[str, ...] = (
    "dim_sheep",
    "dim_date",
    "dim_lactation_stage",
    "dim_management",
    "dim_weather_condition",
    "dim_lunar",
    "dim_data_quality",
    "fact_milk_control",
)
REBUILT_TABLES: tuple[str, ...] = (
    "dim_sheep",
    "dim_date",
    "dim_management",
    "dim_weather_condition",
    "dim_lunar",
    "fact_milk_control",
)
CATALOG_TABLES: tuple[str, ...] = ("dim_lactation_stage", "dim_data_quality")
