"""Model serving: JSON request handling and applicant decisions."""
