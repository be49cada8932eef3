"""Clinic jobs and reports for slots, appointments, treatments and bills."""
