"""Compositions of operators into warehouse loads, reports and the runnable jobs."""
