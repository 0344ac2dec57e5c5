"""Column expressions shared by the workflows."""

from tabloom.functions.hours import hour_of_day, is_valid_hour, serving_day
from tabloom.functions.labels import normalise_label

__all__ = ["hour_of_day", "is_valid_hour", "serving_day", "normalise_label"]
