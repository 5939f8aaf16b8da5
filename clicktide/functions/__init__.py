"""Column expressions shared by the jobs: time text, splitting, day keys."""

from clicktide.functions.text import java_split, split_tokens
from clicktide.functions.timefmt import ts_text, utc_day

__all__ = ["java_split", "split_tokens", "ts_text", "utc_day"]
