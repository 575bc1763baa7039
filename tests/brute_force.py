"""Brute-force reference implementations of the rules, using pairwise record comparisons."""


def sort_by_arrival(records, order=("arrived_ts", "partition_no", "offset_no")):
    return sorted(records, key=lambda record: [getattr(record, name) for name in order])


def position(record):
    return record.partition_no, record.offset_no


def has_value_and_event_time(record):
    return record.rec_value is not None and record.event_ts is not None


def is_usable(record):
    return has_value_and_event_time(record) and record.rec_key is not None


def classify_records(records, rule):
    """Map each (partition, offset) to its deduplication status, using the record value as the event ID."""
    statuses, history, stream_times = {}, {}, {}
    for record in sort_by_arrival(records, rule.order):
        if not has_value_and_event_time(record):
            statuses[position(record)] = "bypassed"
            continue
        scope = tuple(getattr(record, name) for name in rule.scope)
        seen_records = history.setdefault((scope, record.rec_value), [])
        matches = [
            other
            for other in seen_records
            if -rule.before <= other.event_ts - record.event_ts <= rule.after
        ]
        if rule.retention_ms is None or not matches:
            retained = matches
        elif rule.arrival_time:
            retained = [
                other
                for other in matches
                if record.arrived_ts - other.arrived_ts <= rule.retention_ms
            ]
        else:
            retained = [
                other
                for other in matches
                if stream_times[scope] - other.event_ts <= rule.retention_ms
            ]
        statuses[position(record)] = (
            "dropped" if retained else "expired" if matches else "new"
        )
        seen_records.append(record)
        stream_times[scope] = max(
            record.event_ts, stream_times.get(scope, record.event_ts)
        )
    return statuses


def deduplicate_without_refresh(records, reach):
    deduplicated, timestamps_by_value = [], {}
    for record in sort_by_arrival(records):
        if has_value_and_event_time(record):
            timestamps = timestamps_by_value.setdefault(record.rec_value, [])
            if any(abs(ts - record.event_ts) <= reach for ts in timestamps):
                continue
            timestamps.append(record.event_ts)
        deduplicated.append(record)
    return deduplicated


def one_to_one(left_records, right_records, window):
    """Join records one-to-one by key, closest event times first. Return rows of both positions, the key and the lag."""
    right_records = list(filter(is_usable, right_records))
    candidates = sorted(
        (
            abs(right.event_ts - left.event_ts),
            position(left),
            position(right),
            left,
            right,
        )
        for left in filter(is_usable, left_records)
        for right in right_records
        if left.rec_key == right.rec_key
        and abs(right.event_ts - left.event_ts) <= window
    )
    matched_left = set()
    matched_right = set()
    pairs = []
    for _, left_position, right_position, left, right in candidates:
        if left_position not in matched_left and right_position not in matched_right:
            matched_left.add(left_position)
            matched_right.add(right_position)
            pairs.append(
                (
                    *left_position,
                    *right_position,
                    left.rec_key,
                    right.event_ts - left.event_ts,
                )
            )
    return pairs


def storm_onsets(records, threshold, window):
    onsets = []
    arrivals_by_value = {}
    previous_counts = {}
    for record in sort_by_arrival(records):
        if record.rec_value is not None:
            timestamps = arrivals_by_value.setdefault(record.rec_value, [])
            timestamps.append(record.arrived_ts)
            window_count = sum(record.arrived_ts - ts <= window for ts in timestamps)
            if window_count >= threshold > previous_counts.get(record.rec_value, 0):
                onsets.append(record)
            previous_counts[record.rec_value] = window_count
    return onsets
