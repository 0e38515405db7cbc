"""The four data marts, and similar reports that count distinct creatures rather than rows."""
