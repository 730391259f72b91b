"""Forecasts and statistical models of station availability."""
