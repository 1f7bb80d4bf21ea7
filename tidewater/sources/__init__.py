"""Sources and sinks: feed envelopes, raw responses, the raw zone and HTTP."""
