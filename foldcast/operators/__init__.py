"""Generic DataFrame operators, independent of the subscriber and applicant domains."""
