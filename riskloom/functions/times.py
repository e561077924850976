"""Expressions for parsing elapsed-time strings of the form ``D days HH:MM:SS[.fraction]``."""

_ELAPSED_TIME_PATTERN = (
    r"^[0-9]{1,4} [^ ]+ (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
)


def is_valid_time(time: str) -> str:
    """Check whether the whole string is a valid elapsed time; false for null. The middle word is ignored."""
    return f"coalesce({time} RLIKE r'{_ELAPSED_TIME_PATTERN}', false)"


def parse_day(time: str) -> str:
    """Extract the day count from a valid elapsed time."""
    return f"try_cast(substring_index({time}, ' ', 1) AS INT)"


def parse_time_of_day(time: str) -> str:
    """Extract the time of day from a valid elapsed time as an HHMMSS integer, dropping fractional seconds."""
    return f"try_cast(replace(left(substring_index({time}, ' ', -1), 8), ':') AS INT)"


def hour(hhmmss: str) -> str:
    """Extract the hour from a :func:`parse_time_of_day` value."""
    return f"int({hhmmss} div 10000)"


def elapsed_seconds(days: str, hhmmss: str) -> str:
    """Convert a day count and a :func:`parse_time_of_day` value to total elapsed seconds."""
    return f"86400L * {days} + 3600 * {hour(hhmmss)} + 60 * ({hhmmss} div 100 % 100) + {hhmmss} % 100"
