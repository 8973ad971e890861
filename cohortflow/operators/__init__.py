"""DataFrame-to-DataFrame operators of the enrolment model."""
