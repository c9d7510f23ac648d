"""Table-agnostic batch operators over keyed change logs."""
