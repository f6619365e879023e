"""Pipelines that span multiple lake layers: daily runs, date-range runs and full rebuilds."""
