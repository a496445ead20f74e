FROM relevant_event
