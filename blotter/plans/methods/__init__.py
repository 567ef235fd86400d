"""Analysis of offences by modus operandi (MO) code."""
