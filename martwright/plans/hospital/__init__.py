"""Hospital data: bedside vitals, management summaries, readmission risk and drift monitoring."""
