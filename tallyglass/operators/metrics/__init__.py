"""The metric layer and the daily reports built on it."""
