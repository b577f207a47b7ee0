"""Compositions of operators: the acquisition run, its reports and recovery jobs."""
