"""Decisions on top of profiles: quality verdicts, rule plans, stored-report planning and plan application."""
