"""Readers for the enrolment tables and the raw agency feed."""
