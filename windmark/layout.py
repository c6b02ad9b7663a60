"""The fixed positional layout of an hourly climatological station file.

Every station file is comma-separated text with the same 125 columns, addressed
by position.  The names below must equal the published layout exactly; they
are listed in file order.  Only DATE, LATITUDE, LONGITUDE and the sixteen
hourly measures (positions 8 to 23) feed the analysis; the rest are carried
through untouched when a full observation table is landed.
"""

from __future__ import annotations

import re

# The 125 column names of a station file, in file order (positions 0-124).
LAYOUT: tuple[str, ...] = (
    "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", "SOURCE",
    "HourlyAltimeterSetting", "HourlyDewPointTemperature", "HourlyDryBulbTemperature",
    "HourlyPrecipitation", "HourlyPresentWeatherType", "HourlyPressureChange",
    "HourlyPressureTendency", "HourlyRelativeHumidity", "HourlySkyConditions",
    "HourlySeaLevelPressure", "HourlyStationPressure", "HourlyVisibility",
    "HourlyWetBulbTemperature", "HourlyWindDirection", "HourlyWindGustSpeed", "HourlyWindSpeed",
    "Sunrise", "Sunset",
    "DailyAverageDewPointTemperature", "DailyAverageDryBulbTemperature",
    "DailyAverageRelativeHumidity", "DailyAverageSeaLevelPressure",
    "DailyAverageStationPressure", "DailyAverageWetBulbTemperature", "DailyAverageWindSpeed",
    "DailyCoolingDegreeDays", "DailyDepartureFromNormalAverageTemperature",
    "DailyHeatingDegreeDays", "DailyMaximumDryBulbTemperature", "DailyMinimumDryBulbTemperature",
    "DailyPeakWindDirection", "DailyPeakWindSpeed", "DailyPrecipitation", "DailySnowDepth",
    "DailySnowfall", "DailySustainedWindDirection", "DailySustainedWindSpeed", "DailyWeather",
    "MonthlyAverageRH", "MonthlyDaysWithGT001Precip", "MonthlyDaysWithGT010Precip",
    "MonthlyDaysWithGT32Temp", "MonthlyDaysWithGT90Temp", "MonthlyDaysWithLT0Temp",
    "MonthlyDaysWithLT32Temp", "MonthlyDepartureFromNormalAverageTemperature",
    "MonthlyDepartureFromNormalCoolingDegreeDays", "MonthlyDepartureFromNormalHeatingDegreeDays",
    "MonthlyDepartureFromNormalMaximumTemperature", "MonthlyDepartureFromNormalMinimumTemperature",
    "MonthlyDepartureFromNormalPrecipitation", "MonthlyDewpointTemperature",
    "MonthlyGreatestPrecip", "MonthlyGreatestPrecipDate", "MonthlyGreatestSnowDepth",
    "MonthlyGreatestSnowDepthDate", "MonthlyGreatestSnowfall", "MonthlyGreatestSnowfallDate",
    "MonthlyMaxSeaLevelPressureValue", "MonthlyMaxSeaLevelPressureValueDate",
    "MonthlyMaxSeaLevelPressureValueTime", "MonthlyMaximumTemperature", "MonthlyMeanTemperature",
    "MonthlyMinSeaLevelPressureValue", "MonthlyMinSeaLevelPressureValueDate",
    "MonthlyMinSeaLevelPressureValueTime", "MonthlyMinimumTemperature", "MonthlySeaLevelPressure",
    "MonthlyStationPressure", "MonthlyTotalLiquidPrecipitation", "MonthlyTotalSnowfall",
    "MonthlyWetBulb",
    "AWND", "CDSD", "CLDD", "DSNW", "HDSD", "HTDD", "DYTS", "DYHF",
    "NormalsCoolingDegreeDay", "NormalsHeatingDegreeDay",
    "ShortDurationEndDate005", "ShortDurationEndDate010", "ShortDurationEndDate015",
    "ShortDurationEndDate020", "ShortDurationEndDate030", "ShortDurationEndDate045",
    "ShortDurationEndDate060", "ShortDurationEndDate080", "ShortDurationEndDate100",
    "ShortDurationEndDate120", "ShortDurationEndDate150", "ShortDurationEndDate180",
    "ShortDurationPrecipitationValue005", "ShortDurationPrecipitationValue010",
    "ShortDurationPrecipitationValue015", "ShortDurationPrecipitationValue020",
    "ShortDurationPrecipitationValue030", "ShortDurationPrecipitationValue045",
    "ShortDurationPrecipitationValue060", "ShortDurationPrecipitationValue080",
    "ShortDurationPrecipitationValue100", "ShortDurationPrecipitationValue120",
    "ShortDurationPrecipitationValue150", "ShortDurationPrecipitationValue180",
    "REM", "BackupDirection", "BackupDistance", "BackupDistanceUnit", "BackupElements",
    "BackupElevation", "BackupEquipment", "BackupLatitude", "BackupLongitude", "BackupName",
    "WindEquipmentChangeDate",
)

POSITION: dict[str, int] = {name: i for i, name in enumerate(LAYOUT)}

# The hourly measures are the columns whose name contains "hourly" (positions 8-23).
HOURLY_MEASURES: tuple[str, ...] = tuple(n for n in LAYOUT if "hourly" in n.lower())

# The measures the shipped analysis uses.
WIND_SPEED = "HourlyWindSpeed"
DRY_BULB = "HourlyDryBulbTemperature"


def measure_label(column: str) -> str:
    """Layer label of a measure column: its name without the Hourly prefix."""
    return column.replace("Hourly", "")


def snake_name(column: str) -> str:
    """Output column name of a measure: HourlyDryBulbTemperature -> dry_bulb_temperature."""
    label = measure_label(column)
    return re.sub(r"(?<!^)(?=[A-Z])", "_", label).lower()


def layout_ddl(columns: tuple[str, ...] | list[str] = LAYOUT) -> str:
    """All-text DDL schema for the given layout columns (never inferred)."""
    return ", ".join(f"`{c}` STRING" for c in columns)
