SELECT upload_id,
    strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f') AS recording_timestamp
FROM device_uploads
