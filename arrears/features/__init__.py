"""Applicant features derived from loan applications and credit history."""
