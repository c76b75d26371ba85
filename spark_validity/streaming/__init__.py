"""Continuous maintenance of histories as rows arrive."""
