"""``DataFrame -> DataFrame`` operators; each module documents its shuffles."""
