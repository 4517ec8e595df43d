"""Spark jobs that match resort stay orders to nightly inventory and vendor offers."""

from stayfill.session import build_session
from stayfill.settings import RunSettings

__all__ = ["RunSettings", "build_session"]
