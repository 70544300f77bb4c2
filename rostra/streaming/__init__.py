"""The upload stream: diff, log and gate each arriving upload."""
